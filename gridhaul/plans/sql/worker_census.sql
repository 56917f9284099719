-- The workers per country and site, by cores and by speed class.
SELECT *, count(*) AS workers
FROM (
    SELECT workflow, country, site_name, unnest(['cores', 'mips']) AS dimension,
        unnest([cores, 100 * round_even(
            try_cast(regexp_extract(mips, '^([0-9]+(\.[0-9]+)?)Mf$', 1) AS DOUBLE) / 100, 0
        )::BIGINT]) AS level
    FROM (SELECT DISTINCT * FROM worker_nodes)
)
GROUP BY ALL
