-- The boxplot of queuing times per workflow and site.
-- uses: distinct_jobs
SELECT workflow, site, avg(x) AS mean, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, queuing_duration::DOUBLE AS x,
        quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY workflow, site) AS q,
        x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM distinct_jobs
    WHERE queuing_duration IS NOT NULL
)
GROUP BY workflow, site, q
