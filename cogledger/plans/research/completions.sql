-- Each research that a force has finished, at the first tick that reports it.
-- uses: last_data
SELECT game_name, force, value AS research, min(ig_tick) AS ig_tick, count(*) AS times_logged
FROM last_data
WHERE data_type = 'RESEARCH' AND data_subtype = 'COMPLETED' AND value IS NOT NULL
GROUP BY ALL
