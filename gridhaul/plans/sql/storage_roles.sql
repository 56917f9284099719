-- The SEs that each workflow needs, and whether they hold its inputs.
-- uses: complete_transfers
SELECT *, role = 'DefaultSE' OR holds_inputs AS needs_catalog
FROM (
    SELECT workflow, se, if(se = 'vault00.hub.xa', 'DefaultSE', 'SE') AS role,
        EXISTS (
            FROM input_catalog c
            WHERE c.workflow = n.workflow AND list_contains(string_split(locations, ':'), se)
        ) AS holds_inputs
    FROM (
        SELECT workflow, se FROM complete_transfers WHERE up_down IN (1, 2)
        UNION
        SELECT workflow, 'vault00.hub.xa' FROM complete_transfers
    ) n
)
