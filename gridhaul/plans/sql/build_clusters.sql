-- The groups of equal workers in each workflow.
-- uses: normalise_workers
SELECT workflow, prefix, suffix, cores, mips, net_mbps, site_name, close_se, cluster,
    count(*) AS workers,
    coalesce(string_agg(radical::VARCHAR, ',' ORDER BY radical), '') AS radicals,
    mips || 'Mf' AS speed, net_mbps || 'Mbps' AS bandwidth, (2 * net_mbps) || 'Mbps' AS limiter,
    cluster || '_router' AS router, '500us' AS latency, 'FATPIPE' AS sharing_policy
FROM normalise_workers
GROUP BY workflow, prefix, suffix, cores, mips, net_mbps, site_name, close_se, cluster
