-- The size and time of result uploads and downloads.
-- uses: transfer_series
SELECT * FROM transfer_series WHERE series IN ('gate_upload', 'merge_download')
