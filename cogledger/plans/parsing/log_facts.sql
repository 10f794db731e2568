-- uses: outcomes
SELECT date, game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value
FROM outcomes
WHERE source = 'log' AND reason IS NULL
