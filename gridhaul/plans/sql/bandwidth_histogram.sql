-- The transfers of each SE in thirty logarithmic bins.
-- uses: individual_bandwidth
SELECT workflow, direction, se,
    if(hi = lo, 1, least(30, floor(30 * (x - lo) / (hi - lo)) + 1))::INTEGER AS bin,
    lo, hi, count(*) AS transfers
FROM (
    SELECT *, log10(kb_per_s) AS x, min(x) OVER chart AS lo, max(x) OVER chart AS hi
    FROM individual_bandwidth
    WHERE kb_per_s > 0
    WINDOW chart AS (PARTITION BY workflow, direction)
)
GROUP BY ALL
