-- How often each test duration occurs at each SE.
-- uses: charted_transfers
SELECT workflow, se, se_suffix, time_ms, time_ms / 1000 AS seconds, count(*) AS tests
FROM charted_transfers
WHERE up_down = 0
GROUP BY ALL
