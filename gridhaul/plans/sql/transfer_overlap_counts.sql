-- The peers that overlap each transfer, per scope.
-- uses: slice_counts, transfer_links
SELECT workflow, seq, on_se AS overlaps_se, on_site AS overlaps_site, on_link AS overlaps_link,
    if(cluster IS NULL, NULL, on_cluster) AS overlaps_cluster,
    if(cluster IS NULL, NULL, on_cluster_link) AS overlaps_cluster_link
FROM slice_counts JOIN transfer_links USING (workflow, seq)
WHERE slice = 0
