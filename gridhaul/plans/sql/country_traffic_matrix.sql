-- The traffic between countries by kind.
-- uses: complete_transfers
SELECT *, bytes / sum(bytes) OVER (PARTITION BY src_country, up_down) AS share
FROM (
    SELECT string_split(split_part(source, ':', 1), '.')[-1] AS src_country,
        string_split(split_part(destination, ':', 1), '.')[-1] AS dst_country,
        up_down, count(*) AS transfers, count(DISTINCT workflow) AS workflows,
        sum(file_size)::BIGINT AS bytes
    FROM complete_transfers
    WHERE file_size > 0
    GROUP BY ALL
)
