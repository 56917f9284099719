-- The elements of all twelve scenarios.
-- uses: build_clusters, gateway_routes, bandwidth_by_se, network_link_elements, se_link_elements
-- uses: service_routes, shared_routes, asymmetric_routes, site_routes, bypass_routes
WITH scenarios (scenario, routing, se_variant, link_variant, families, backbone) AS (
    VALUES
        ('10G_SE', 'shared', 'mock', NULL, []::VARCHAR[], 'default'),
        ('Avg_SE', 'shared', 'avg', NULL, [], 'default'),
        ('Max_SE', 'shared', 'max', NULL, [], 'default'),
        ('Asym_Avg_SE', 'asymmetric', 'asym_avg', NULL, [], 'default'),
        ('Asym_Max_SE', 'asymmetric', 'asym_max', NULL, [], 'default'),
        ('Avg_Site', 'site', NULL, 'avg', ['link'], 'default'),
        ('Max_Site', 'site', 'max_limiter', 'max', ['link'], 'max'),
        ('Corr_Max_Site', 'site', 'corr_max_limiter', 'corr_max', ['link'], 'corr_max'),
        ('Avg_cluster', 'site', NULL, 'avg', ['link', 'cluster'], 'default'),
        ('Corr_Max_cluster', 'site', 'corr_max_limiter', 'corr_max',
            ['link', 'cluster'], 'corr_max'),
        ('Avg_cluster_bypass', 'site', NULL, 'avg', ['link', 'cluster', 'cluster_link'], 'default'),
        ('Corr_Max_cluster_bypass', 'site', 'corr_max_limiter', 'corr_max',
            ['link', 'cluster', 'cluster_link'], 'corr_max')
),
gateways AS (
    FROM gateway_routes JOIN scenarios ON variant = if('cluster' IN families, 'linked', 'plain')
)
SELECT workflow, scenario, kind, id, src, dst, bandwidth_bps, latency_us, links
FROM (
    SELECT workflow, scenario, 'cluster' AS kind, cluster AS id
    FROM build_clusters JOIN gateways USING (workflow, site_name, cluster)
    UNION ALL BY NAME
    SELECT workflow, scenario, 'se' AS kind, se AS id FROM bandwidth_by_se, scenarios
    UNION ALL BY NAME
    SELECT workflow, scenario, 'link' AS kind, id, bandwidth_bps,
        if(family = 'backbone' AND 'cluster' IN families, 0, latency_us) AS latency_us
    FROM network_link_elements JOIN scenarios ON variant = CASE
        WHEN family = 'backbone' THEN backbone
        WHEN family IN families THEN link_variant
    END
    UNION ALL BY NAME
    SELECT workflow, scenario, 'link' AS kind, id, bandwidth_bps, latency_us
    FROM se_link_elements JOIN scenarios ON variant = se_variant
    UNION ALL BY NAME
    SELECT DISTINCT workflow, scenario, 'link' AS kind, link AS id,
        1e10 AS bandwidth_bps, 500 AS latency_us
    FROM service_routes, scenarios
    UNION ALL BY NAME
    SELECT workflow, scenario, 'route' AS kind, src, dst, [link] AS links
    FROM service_routes, scenarios
    UNION ALL BY NAME
    SELECT workflow, scenario, 'route' AS kind, src, dst, links FROM gateways
    UNION ALL BY NAME
    SELECT workflow, scenario, 'route' AS kind, src, dst, [link] AS links
    FROM shared_routes JOIN scenarios ON routing = 'shared'
    UNION ALL BY NAME
    SELECT workflow, scenario, 'route' AS kind, src, dst, [link] AS links
    FROM asymmetric_routes JOIN scenarios ON routing = 'asymmetric'
    UNION ALL BY NAME
    SELECT workflow, scenario, 'route' AS kind, src, dst,
        if(se_variant IS NULL, [link], [link, limiter]) AS links
    FROM site_routes JOIN scenarios ON routing = 'site'
    UNION ALL BY NAME
    SELECT workflow, scenario, 'bypass' AS kind, src, dst,
        if(se_variant IS NULL, [link], [site_link, link, limiter]) AS links
    FROM bypass_routes JOIN scenarios ON 'cluster_link' IN families
)
