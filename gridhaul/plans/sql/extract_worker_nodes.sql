-- The first log of each machine description, with completed names.
-- uses: log_machine_facts, complete_host_names
SELECT workflow, file_name AS first_log, ts,
    CASE WHEN candidates IS NULL THEN m.name ELSE full_name END AS name,
    cores, mips, net_speed, site_name,
    CASE WHEN candidates IS NULL THEN m.country ELSE c.country END AS country,
    close_se
FROM log_machine_facts m LEFT JOIN complete_host_names c USING (workflow, name)
QUALIFY row_number() OVER (
    PARTITION BY workflow, m.name, cores, mips, net_speed, site_name, m.country, close_se
    ORDER BY file_name
) = 1
