-- The job processes that do not fit their platform or catalog.
-- uses: job_processes, normalise_workers, gateway_routes, bandwidth_by_se, site_routes
-- uses: storage_roles
WITH homes AS (
    SELECT DISTINCT workflow, model_name AS host, site_name
    FROM normalise_workers JOIN gateway_routes USING (workflow, site_name, cluster)
    WHERE radical IS NOT NULL AND variant = 'linked'
),
processes AS (
    SELECT *, EXISTS (FROM homes h WHERE h.workflow = p.workflow AND h.host = p.host) AS has_site
    FROM job_processes p
)
SELECT DISTINCT * FROM (
    SELECT workflow, seq, job_id, 'unknown_host' AS problem, host AS name
    FROM processes WHERE NOT has_site
    UNION ALL
    SELECT workflow, seq, job_id, 'bad_argument', host FROM processes
    WHERE coalesce(start_time, -1) < 0 OR coalesce(compute_duration, -1) < 0 OR input_se IS NULL
    UNION ALL
    SELECT workflow, seq, job_id,
        CASE
            WHEN NOT EXISTS (FROM bandwidth_by_se b WHERE b.workflow = p.workflow AND b.se = p.used)
                THEN 'unknown_se'
            WHEN has_site AND NOT EXISTS (
                FROM homes h JOIN site_routes r USING (workflow, site_name)
                WHERE h.workflow = p.workflow AND h.host = p.host AND r.se = p.used
            ) THEN 'no_route'
            WHEN EXISTS (
                FROM storage_roles s
                WHERE s.workflow = p.workflow AND s.se = p.used AND NOT needs_catalog
            ) THEN 'no_inputs'
        END,
        used
    FROM (SELECT *, unnest([wrapper_se, release_se, input_se]) AS used FROM processes) p
    WHERE used IS NOT NULL
)
WHERE problem IS NOT NULL
