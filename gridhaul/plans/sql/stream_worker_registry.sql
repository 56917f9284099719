-- Each machine with its latest description.
-- uses: log_machine_facts
SELECT name, count(*) OVER machine AS logs, min(ts) OVER machine AS first_ts, ts AS last_ts,
    cores, mips, net_speed, site_name, close_se
FROM log_machine_facts
WHERE name IS NOT NULL AND ts IS NOT NULL
WINDOW machine AS (PARTITION BY name)
QUALIFY row_number() OVER (machine ORDER BY ts DESC, workflow DESC, file_name DESC) = 1
