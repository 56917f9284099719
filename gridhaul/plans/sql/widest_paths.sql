-- The widest and the shortest path from each SE to each site it reaches.
-- uses: bandwidth_by_link
WITH RECURSIVE edges AS (
    SELECT workflow, direction = 'from' AS at_se, if(at_se, se, site_name) AS node,
        if(at_se, site_name, se) AS next_node, max_bps
    FROM bandwidth_by_link
),
widths AS (
    SELECT workflow, node AS se, at_se, node, 'infinity'::DOUBLE AS width FROM edges WHERE at_se
    UNION
    SELECT workflow, se, NOT at_se, next_node, least(width, max_bps)
    FROM widths JOIN edges USING (workflow, at_se, node)
),
lengths AS (
    SELECT workflow, node AS se, at_se, node, 0 AS hops,
        2 * count(DISTINCT node) OVER (PARTITION BY workflow) AS longest
    FROM edges
    WHERE at_se
    UNION
    SELECT workflow, se, NOT at_se, next_node, hops + 1, longest
    FROM lengths JOIN edges USING (workflow, at_se, node)
    WHERE hops < longest
)
SELECT workflow, se, node AS site_name, width_bps, min_hops, max_bps AS direct_bps
FROM (SELECT workflow, se, node, max(width) AS width_bps FROM widths WHERE NOT at_se GROUP BY ALL)
JOIN (SELECT workflow, se, node, min(hops) AS min_hops FROM lengths WHERE NOT at_se GROUP BY ALL)
    USING (workflow, se, node)
LEFT JOIN (SELECT workflow, node AS se, next_node AS node, max_bps FROM edges WHERE at_se)
    USING (workflow, se, node)
