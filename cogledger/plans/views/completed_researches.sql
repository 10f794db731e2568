-- uses: last_data
SELECT game_name, force, ig_tick, ig_date, data_name, value
FROM last_data
WHERE data_type = 'RESEARCH' AND data_subtype = 'COMPLETED'
