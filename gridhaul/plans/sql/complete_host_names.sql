-- Machine names without a known suffix, and the dumped name that completes them.
-- uses: log_machine_facts, extract_job_dump
SELECT m.workflow, m.name, count(DISTINCT d.name) AS candidates,
    CASE WHEN candidates = 1 THEN min(d.name) END AS full_name,
    string_split(full_name, '.')[-1] AS country
FROM log_machine_facts m
LEFT JOIN extract_job_dump d
    ON d.workflow = m.workflow AND starts_with(d.name || '.', m.name || '.')
WHERE m.name IS NOT NULL
    AND NOT EXISTS (FROM host_suffixes WHERE contains(suffix, string_split(m.name, '.')[-1]))
GROUP BY m.workflow, m.name
