-- The links and limiters of each SE in every variant.
-- uses: bandwidth_by_se, se_direction_estimates
SELECT workflow, variant, id, se,
    if(variant = 'mock', bps, greatest(1000, round_even(bps / 0.97, 0))) AS bandwidth_bps,
    if(variant LIKE '%limiter', 0, 750) AS latency_us,
    if(variant IN ('avg', 'asym_avg'), 'FATPIPE', NULL) AS sharing_policy
FROM (
    SELECT workflow, se, se || '_link' AS id,
        unnest(['mock', 'avg', 'max']) AS variant, unnest([mock_bps, avg_bps, max_bps]) AS bps
    FROM bandwidth_by_se
    UNION ALL
    SELECT workflow, se, se || '_link_' || direction,
        unnest(['asym_avg', 'asym_max', 'max_limiter', 'corr_max_limiter']),
        unnest([avg_bps, max_bps, max_bps, corr_max_bps])
    FROM se_direction_estimates
)
