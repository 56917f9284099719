-- The bandwidth into and out of each SE.
-- uses: se_direction_estimates
SELECT workflow, se,
    i.avg_bps AS avg_to, i.max_bps AS max_to, i.corr_max_bps AS corr_max_to,
    o.avg_bps AS avg_from, o.max_bps AS max_from, o.corr_max_bps AS corr_max_from
FROM (FROM se_direction_estimates WHERE direction = 'to') i
FULL JOIN (FROM se_direction_estimates WHERE direction = 'from') o USING (workflow, se)
