-- The greatest number of each counter at each tick of the latest imports.
-- uses: latest_amounts
SELECT game_name, force, data_type, data_subtype, data_name, ig_tick, max(amount) AS amount
FROM latest_amounts
WHERE data_type IN ('SOLID', 'FLUID', 'KILLS', 'BUILD') AND data_subtype IN ('INPUT', 'OUTPUT')
    AND value IS NOT NULL
GROUP BY ALL
