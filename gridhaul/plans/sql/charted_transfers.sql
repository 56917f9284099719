-- The complete transfers that moved something, with their SE's first and last label.
-- uses: complete_transfers
SELECT * REPLACE (string_split(se, '.')[1] AS se), string_split(se, '.')[-1] AS se_suffix
FROM complete_transfers
WHERE file_size <> 0
