-- In folders that were just built, every file is current: tables, models and run parameters.
-- uses: build_result_folders, generate_run_parameters
SELECT workflow, path[len(workflow) + 2:] AS file_name, 'current' AS status, records
FROM build_result_folders
UNION ALL
SELECT workflow, 'simgrid_files/run_parameters.csv', 'current', count(replay)
FROM (SELECT DISTINCT workflow FROM build_result_folders)
LEFT JOIN generate_run_parameters USING (workflow)
GROUP BY workflow
