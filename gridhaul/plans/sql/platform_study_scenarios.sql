-- The ten scenarios without bypasses.
-- uses: all_platforms
SELECT * FROM all_platforms WHERE NOT ends_with(scenario, '_bypass')
