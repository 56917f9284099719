-- The archived transfers, followed by the extracted ones.
-- uses: extract_file_transfers
SELECT DISTINCT *, false AS is_new FROM file_transfers
UNION ALL
SELECT e.* REPLACE (seq + coalesce(last_seq, 0) AS seq), true
FROM extract_file_transfers e
LEFT JOIN (SELECT workflow, max(seq) AS last_seq FROM file_transfers GROUP BY ALL) USING (workflow)
