-- The archived workers and the extracted descriptions that they lack.
-- uses: extract_worker_nodes
SELECT DISTINCT *, false AS is_new FROM worker_nodes
UNION ALL
SELECT * EXCLUDE (first_log), true
FROM extract_worker_nodes e
WHERE NOT EXISTS (
    FROM worker_nodes w
    WHERE (w.workflow, w.name, w.cores, w.mips, w.net_speed, w.site_name, w.country, w.close_se)
        IS NOT DISTINCT FROM
        (e.workflow, e.name, e.cores, e.mips, e.net_speed, e.site_name, e.country, e.close_se)
)
QUALIFY row_number() OVER (
    PARTITION BY workflow, name, cores, mips, net_speed, site_name, country, close_se
    ORDER BY first_log
) = 1
