-- Undefined links and doubled ids in the platforms.
-- uses: generate_platform
SELECT workflow, scenario, 'undefined_link' AS problem, id, count(*) AS n
FROM (SELECT workflow, scenario, unnest(list_distinct(links)) AS id FROM generate_platform)
ANTI JOIN (FROM generate_platform WHERE kind = 'link') USING (workflow, scenario, id)
GROUP BY workflow, scenario, id
UNION ALL
SELECT workflow, scenario, 'duplicate_' || kind, id, count(*)
FROM generate_platform
WHERE kind IN ('link', 'cluster')
GROUP BY workflow, scenario, kind, id
HAVING count(*) > 1
