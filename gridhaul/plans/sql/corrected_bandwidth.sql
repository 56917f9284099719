-- The harmonic mean of each transfer's peers over its slices, and its bandwidth times that.
-- uses: competing_transfers, slice_counts
SELECT workflow, seq, file_type, direction, se, site_name, cluster, bandwidth,
    coalesce(mean_se, 1) AS concurrency_se,
    coalesce(mean_site, 1) AS concurrency_site,
    coalesce(mean_link, 1) AS concurrency_link,
    if(cluster IS NULL, NULL, coalesce(mean_cluster, 1)) AS concurrency_cluster,
    if(cluster IS NULL, NULL, coalesce(mean_cluster_link, 1)) AS concurrency_cluster_link,
    bandwidth * concurrency_se AS corrected_se,
    bandwidth * concurrency_site AS corrected_site,
    bandwidth * concurrency_link AS corrected_link,
    bandwidth * concurrency_cluster AS corrected_cluster,
    bandwidth * concurrency_cluster_link AS corrected_cluster_link
FROM competing_transfers
LEFT JOIN (
    SELECT workflow, seq,
        1 / avg(1 / greatest(on_se, 1)) AS mean_se,
        1 / avg(1 / greatest(on_site, 1)) AS mean_site,
        1 / avg(1 / greatest(on_link, 1)) AS mean_link,
        1 / avg(1 / greatest(on_cluster, 1)) AS mean_cluster,
        1 / avg(1 / greatest(on_cluster_link, 1)) AS mean_cluster_link
    FROM slice_counts
    WHERE slice > 0
    GROUP BY workflow, seq
) USING (workflow, seq)
