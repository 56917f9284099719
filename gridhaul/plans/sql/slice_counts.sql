-- The peers of each transfer in each of its slices, per scope; slice 0 is the whole transfer.
-- uses: competing_transfers
SELECT a.workflow, a.seq, slice,
    count(*) FILTER (p.se = a.se) AS on_se,
    count(*) FILTER (p.site_name = a.site_name) AS on_site,
    count(*) FILTER (p.se = a.se AND p.site_name = a.site_name) AS on_link,
    count(*) FILTER (p.cluster = a.cluster) AS on_cluster,
    count(*) FILTER (p.cluster = a.cluster AND p.se = a.se AND p.site_name = a.site_name)
        AS on_cluster_link
FROM (
    SELECT a, p, unnest(range(a.slices + 1)) AS slice
    FROM competing_transfers a
    LEFT JOIN competing_transfers p ON p.workflow = a.workflow AND p.direction = a.direction
        AND p.begin_cs < a.end_cs AND p.end_cs >= a.begin_cs
        AND (p.se = a.se OR p.site_name = a.site_name OR p.cluster = a.cluster)
)
WHERE slice = 0 OR (
    a.slices * (p.begin_cs - a.begin_cs) < slice * (a.end_cs - a.begin_cs)
    AND a.slices * (p.end_cs - a.begin_cs) >= (slice - 1) * (a.end_cs - a.begin_cs)
)
GROUP BY ALL
