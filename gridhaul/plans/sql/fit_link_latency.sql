-- The least-squares line of seconds over megabytes for each link.
-- uses: complete_transfers
SELECT se, site_name, direction, count(*) AS n,
    any_value(intercept) AS latency_s, any_value(slope) AS seconds_per_mb,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_s
FROM (
    SELECT *, file_size / 1e6 AS x, time_ms / 1000 AS y,
        regr_intercept(y, x) OVER link AS intercept, regr_slope(y, x) OVER link AS slope
    FROM complete_transfers
    WHERE up_down IN (0, 1, 2) AND file_size > 0 AND time_ms > 0
    WINDOW link AS (PARTITION BY se, site_name, direction)
)
GROUP BY se, site_name, direction
HAVING n >= 10 AND count(DISTINCT file_size) >= 2
