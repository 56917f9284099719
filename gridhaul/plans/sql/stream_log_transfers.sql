-- A stream of logs ends with the transfers of all of them.
-- uses: log_transfer_records
SELECT * FROM log_transfer_records
