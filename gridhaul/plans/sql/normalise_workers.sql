-- Each distinct named worker row with the parts of its name, its speeds and its cluster.
SELECT workflow, ts, name, hostname, prefix, radical, suffix,
    prefix || coalesce(radical::VARCHAR, 'NA') || suffix AS model_name,
    cores, tens AS mips, net_mbps, site_name, close_se,
    concat(prefix, '-', cores, 'cores-at-', coalesce(tens::VARCHAR, 'NA'), 'MIPS', suffix)
        AS cluster
FROM (
    SELECT *,
        string_split(name, '.')[1] AS hostname,
        substr(name, length(hostname) + 1) AS suffix,
        translate(hostname, '0123456789', '') AS prefix,
        CASE WHEN regexp_full_match(hostname, '[A-Za-z0-9-]*')
            THEN try_cast(regexp_replace(hostname, '[^0-9]', '', 'g') AS BIGINT)
        END AS radical,
        10 * round_even(
            try_cast(regexp_extract(mips, '^([0-9]+(\.[0-9]+)?)Mf$', 1) AS DOUBLE) / 10, 0
        )::BIGINT AS tens,
        coalesce(
            try_cast(regexp_extract(net_speed, '^(-?[0-9]+)Mbps$', 1) AS BIGINT),
            try_cast(regexp_extract(net_speed, '^(-?[0-9]+)Gbps$', 1) AS BIGINT) * 1000
        ) AS net_mbps
    FROM (SELECT DISTINCT * FROM worker_nodes WHERE name IS NOT NULL)
)
