-- The boxplot of gate download times per workflow, SE, size and site.
-- uses: charted_transfers
SELECT workflow, se, file_size, site_name, count(*) AS n,
    q[1] / 1000 AS q1, q[2] / 1000 AS median, q[3] / 1000 AS q3,
    min(time_ms) FILTER (inside) / 1000 AS whisker_low,
    max(time_ms) FILTER (inside) / 1000 AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *,
        quantile_cont(time_ms, [0.25, 0.5, 0.75])
            OVER (PARTITION BY workflow, se, file_size, site_name) AS q,
        time_ms BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM charted_transfers
    WHERE up_down = 2 AND job_type = 'gate'
)
GROUP BY workflow, se, file_size, site_name, q
