-- A route with its own link and a limiter for each observed site, SE and direction.
-- uses: transfer_links
SELECT workflow, se, site_name, direction,
    'AS_' || if(direction = 'to', site_name, se) AS src,
    'AS_' || if(direction = 'to', se, site_name) AS dst,
    if(direction = 'to', src || '_router', se) AS gw_src,
    if(direction = 'to', se, dst || '_router') AS gw_dst,
    link,
    if(direction = 'to', se || '-' || site_name, site_name || '-' || se) AS reverse_link,
    se || '_link_' || direction AS limiter,
    if(count(*) OVER (PARTITION BY workflow, se, site_name) = 2, 'NO', 'YES') AS symmetrical
FROM (SELECT DISTINCT workflow, se, site_name, direction, link FROM transfer_links)
SEMI JOIN worker_nodes USING (workflow, site_name)
