-- How far the transfer times of each scenario are from the measured ones, along its own routes.
-- uses: all_platforms, corrected_bandwidth, complete_transfers, transfer_timeline
WITH moves AS (
    SELECT c.*, t.file_size, l.duration_cs / 100 AS measured
    FROM corrected_bandwidth c
    JOIN complete_transfers t USING (workflow, seq) JOIN transfer_timeline l USING (workflow, seq)
    WHERE t.up_down <> 0 AND t.file_size > 0 AND l.duration_cs > 0
),
ways AS (
    SELECT m.*, r.scenario, unnest(coalesce(b.links, g.links || r.links)) AS id
    FROM moves m
    JOIN all_platforms g ON g.workflow = m.workflow AND g.kind = 'route'
        AND g.src = m.cluster AND g.dst = 'AS_' || m.site_name || '_gw'
    JOIN all_platforms r ON r.workflow = m.workflow AND r.scenario = g.scenario AND r.kind = 'route'
        AND [r.src, r.dst] = if(
            m.direction = 'from' OR g.scenario IN ('10G_SE', 'Avg_SE', 'Max_SE'),
            ['AS_' || m.se, 'AS_' || m.site_name], ['AS_' || m.site_name, 'AS_' || m.se]
        )
    LEFT JOIN (SELECT DISTINCT * FROM all_platforms WHERE kind = 'bypass') b
        ON b.workflow = m.workflow AND b.scenario = g.scenario
        AND b.links[(len(b.links) + 1) // 2] = if(
            m.direction = 'from',
            concat_ws('-', m.site_name, m.se, m.cluster),
            concat_ws('-', m.cluster, m.site_name, m.se)
        )
),
definitions AS (
    SELECT DISTINCT workflow, scenario, id, bandwidth_bps, family, sharing_policy
    FROM all_platforms JOIN (
        FROM network_link_elements UNION ALL BY NAME SELECT *, 'se' AS family FROM se_link_elements
    ) USING (workflow, id, bandwidth_bps)
    WHERE (variant LIKE '%avg') = (scenario LIKE '%Avg%' AND family <> 'backbone')
),
times AS (
    SELECT workflow, seq, scenario, measured, bool_and(family IS NOT NULL) AS is_whole,
        1 + 8 * file_size::DOUBLE / min(bandwidth_bps / CASE
            WHEN sharing_policy = 'FATPIPE' THEN 1
            WHEN family = 'se' THEN concurrency_se
            WHEN family = 'backbone' THEN concurrency_site
            WHEN family = 'link' THEN concurrency_link
            WHEN family = 'cluster' THEN concurrency_cluster
            ELSE concurrency_cluster_link
        END) AS modelled
    FROM ways LEFT JOIN definitions USING (workflow, scenario, id)
    GROUP BY workflow, seq, scenario, measured, file_size
    QUALIFY count(*) FILTER (is_whole) OVER (PARTITION BY workflow, seq) = 12
),
errors AS (
    SELECT workflow, scenario, count(*) AS transfers, sum(measured) AS measured_s,
        sum(modelled) AS modelled_s, avg(abs(ln(modelled / measured))) AS error
    FROM times GROUP BY workflow, scenario
)
SELECT *, (
    SELECT count(*) + 1 FROM errors o WHERE o.workflow = e.workflow AND e.error - o.error > 1e-6
)::INTEGER AS rank
FROM errors e
