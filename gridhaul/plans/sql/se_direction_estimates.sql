-- The figures of the most telling file type for each SE and direction.
-- uses: corrected_bandwidth
SELECT workflow, se, direction,
    round_even(round(avg(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS avg_bps,
    round_even(round(max(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS max_bps,
    round_even(round(max(corrected_se) * 2 ** 23) / 2 ** 23, 0) AS corr_max_bps
FROM corrected_bandwidth
GROUP BY workflow, se, direction, file_type
QUALIFY row_number() OVER (
    PARTITION BY workflow, se, direction
    ORDER BY file_type <> if(direction = 'to', 'Partial Upload', 'Release'), max_bps DESC, file_type
) = 1
