-- Declarations of and uploads to each SE, per site and country.
-- uses: charted_transfers
SELECT workflow, site_name, country, se, se_suffix,
    count(*) FILTER (is_declaration) AS declared, count(*) FILTER (NOT is_declaration) AS used
FROM (
    SELECT workflow, site_name, country, string_split(close_se, '.')[1] AS se,
        string_split(close_se, '.')[-1] AS se_suffix, true AS is_declaration
    FROM (SELECT DISTINCT * FROM worker_nodes WHERE close_se IS NOT NULL)
    UNION ALL
    SELECT t.workflow, w.site_name, string_split(source, '.')[-1], se, se_suffix, false
    FROM charted_transfers t
    JOIN (SELECT DISTINCT workflow, name, site_name FROM worker_nodes) w
        ON w.workflow = t.workflow AND w.name = t.source
    WHERE up_down = 1
)
GROUP BY ALL
