-- The sites and SEs of each workflow with the smallest site that uploads connect them to.
-- uses: complete_transfers
WITH RECURSIVE ties AS (
    SELECT DISTINCT workflow, unnest(['site', 'se']) AS kind, unnest([site_name, se]) AS name,
        unnest(['se', 'site']) AS next_kind, unnest([se, site_name]) AS next_name
    FROM complete_transfers
    WHERE up_down = 1
),
reached AS (
    SELECT workflow, name AS origin, kind, name FROM ties WHERE kind = 'site'
    UNION
    SELECT workflow, origin, next_kind, next_name
    FROM reached JOIN ties USING (workflow, kind, name)
)
SELECT *,
    count(*) FILTER (kind = 'site') OVER (PARTITION BY workflow, domain) AS sites,
    count(*) FILTER (kind = 'se') OVER (PARTITION BY workflow, domain) AS ses
FROM (SELECT workflow, kind, name, min(origin) AS domain FROM reached GROUP BY ALL)
