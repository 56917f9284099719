-- The distinct transfers without a missing field, with their ends by role.
SELECT *,
    if(up_down = 2, source, destination) AS se,
    if(up_down = 2, destination, source) AS worker,
    if(up_down = 2, 'from', 'to') AS direction
FROM (SELECT DISTINCT * FROM file_transfers WHERE COLUMNS(*) IS NOT NULL)
