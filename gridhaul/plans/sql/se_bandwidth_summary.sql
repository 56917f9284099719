-- The mean and greatest bandwidth from and to each SE.
-- uses: individual_bandwidth
SELECT workflow, se, unnest(['AVG', 'MAX']) AS statistic,
    if(b.direction = 'Uplink', 'UP', 'DOWN') AS direction,
    unnest([avg(b.kb_per_s), max(b.kb_per_s)]) AS kb_per_s
FROM individual_bandwidth b
WHERE b.kb_per_s > 0
GROUP BY workflow, se, b.direction
