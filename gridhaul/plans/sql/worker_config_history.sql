-- The periods in which each host kept one configuration.
-- uses: normalise_workers
SELECT name, version, cores, mips, net_mbps, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY name ORDER BY version) AS valid_to, count(*) AS sightings
FROM (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY name ORDER BY place) AS version
    FROM (
        SELECT *, row_number() OVER in_time AS place,
            lag([cores, mips, net_mbps]) OVER in_time IS DISTINCT FROM [cores, mips, net_mbps]
                AS changed
        FROM (SELECT DISTINCT name, ts, cores, mips, net_mbps FROM normalise_workers)
        WHERE ts IS NOT NULL
        WINDOW in_time AS (
            PARTITION BY name ORDER BY ts, cores, mips NULLS FIRST, net_mbps NULLS FIRST
        )
    )
)
GROUP BY name, version, cores, mips, net_mbps
