-- The boxplot of log bandwidths per workflow, SE and direction.
-- uses: individual_bandwidth
SELECT workflow, se, direction, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, log10(kb_per_s) AS x,
        quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY workflow, se, direction) AS q,
        x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM individual_bandwidth
    WHERE kb_per_s > 0
)
GROUP BY workflow, se, direction, q
