-- The narrowest link and the total latency of each route.
-- uses: generate_platform
SELECT workflow, scenario, r.kind, r.src, r.dst, len(r.links)::INTEGER AS hops,
    count(*) FILTER (l.id IS NULL) AS undefined_hops,
    first(l.id ORDER BY narrowest, hop) FILTER (l.id IS NOT NULL) AS bottleneck,
    min(narrowest) AS bandwidth_bps, sum(slowest)::BIGINT AS latency_us
FROM (
    SELECT DISTINCT workflow, scenario, kind, src, dst, links,
        unnest(links) AS id, generate_subscripts(links, 1) AS hop
    FROM generate_platform
) r
LEFT JOIN (
    SELECT workflow, scenario, id, min(bandwidth_bps) AS narrowest, max(latency_us) AS slowest
    FROM generate_platform
    WHERE kind = 'link'
    GROUP BY ALL
) l USING (workflow, scenario, id)
GROUP BY workflow, scenario, r.kind, r.src, r.dst, r.links
