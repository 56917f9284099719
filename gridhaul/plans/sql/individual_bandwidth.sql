-- The bandwidth of each upload and download.
-- uses: charted_transfers
SELECT workflow, seq, se, if(up_down = 2, 'Uplink', 'Downlink') AS direction,
    file_size / nullif(time_ms - 990, 0) AS kb_per_s
FROM charted_transfers
WHERE up_down IN (1, 2)
