-- The SE, site, cluster and links of each transfer.
-- uses: transfer_timeline, complete_transfers, normalise_workers
SELECT t.workflow, seq, direction, se, t.site_name, cluster,
    if(direction = 'from', se || '-' || t.site_name, t.site_name || '-' || se) AS link,
    CASE direction
        WHEN 'from' THEN t.site_name || '-' || se || '-' || cluster
        ELSE cluster || '-' || t.site_name || '-' || se
    END AS cluster_link
FROM complete_transfers t
JOIN transfer_timeline USING (workflow, seq)
LEFT JOIN normalise_workers w ON w.workflow = t.workflow AND hostname = split_part(worker, '.', 1)
QUALIFY row_number() OVER (
    PARTITION BY t.workflow, seq ORDER BY w.name = worker DESC, w.ts DESC NULLS LAST, cluster
) = 1
