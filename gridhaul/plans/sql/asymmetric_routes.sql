-- The same pairs, routed over the inbound or outbound link of the SE.
-- uses: site_routes
SELECT workflow, se, site_name, direction, src, dst, gw_src, gw_dst,
    se || '_link_' || direction AS link,
    se || if(direction = 'to', '_link_from', '_link_to') AS reverse_link,
    symmetrical
FROM site_routes
