-- What each workflow has in each archive table after the import, and what was left out.
-- uses: load_job_dump_csv, load_worker_csv, load_transfer_csv, load_catalog_csv
WITH files AS (
    SELECT DISTINCT workflow, table_name, true AS imported
    FROM csv_lines JOIN (
        VALUES ('db_dump.csv', 'job_dumps'), ('worker_nodes.csv', 'worker_nodes'),
            ('file_transfer.csv', 'file_transfers'), ('catalog.csv', 'input_catalog')
    ) kinds (file_name, table_name) USING (file_name)
),
lines AS (
    SELECT workflow, table_name, count(*) FILTER (status <> 'ok') AS rejected,
        count(*) FILTER (status = 'ok') AS sound, count(DISTINCT id) FILTER (status = 'ok') AS kept
    FROM (
        SELECT workflow, 'job_dumps' AS table_name, status, job_id::VARCHAR AS id
        FROM load_job_dump_csv
        UNION ALL
        SELECT workflow, 'worker_nodes', status, concat(
            ts, ',', name, ',', cores, ',', mips, ',', net_speed, ',', site_name, ',', country,
            ',', close_se
        )
        FROM load_worker_csv
        UNION ALL SELECT workflow, 'file_transfers', status, line_no::VARCHAR FROM load_transfer_csv
        UNION ALL SELECT workflow, 'input_catalog', status, file_path FROM load_catalog_csv
    )
    GROUP BY workflow, table_name
),
earlier AS (
    SELECT workflow, table_name, count(*) AS archived
    FROM (
        SELECT workflow, 'job_dumps' AS table_name FROM (SELECT DISTINCT * FROM job_dumps)
        UNION ALL SELECT workflow, 'worker_nodes' FROM (SELECT DISTINCT * FROM worker_nodes)
        UNION ALL SELECT workflow, 'file_transfers' FROM (SELECT DISTINCT * FROM file_transfers)
        UNION ALL SELECT workflow, 'input_catalog' FROM (SELECT DISTINCT * FROM input_catalog)
    )
    GROUP BY workflow, table_name
)
SELECT workflow, table_name, files.imported IS NOT NULL AS imported,
    if(files.imported, coalesce(kept, 0), archived) AS stored_rows,
    coalesce(rejected, 0) AS rejected_lines, coalesce(sound - kept, 0) AS repeated_lines
FROM files LEFT JOIN lines USING (workflow, table_name)
FULL JOIN earlier USING (workflow, table_name)
