-- The sound transfer lines of the result folders that have all four files.
-- uses: load_transfer_csv
SELECT * EXCLUDE (status) RENAME (line_no AS seq)
FROM load_transfer_csv
WHERE status = 'ok' AND workflow IN (
    SELECT workflow FROM csv_lines
    WHERE file_name IN ('db_dump.csv', 'worker_nodes.csv', 'file_transfer.csv', 'catalog.csv')
    GROUP BY workflow
    HAVING count(DISTINCT file_name) = 4
)
