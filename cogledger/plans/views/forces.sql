-- uses: last_data
SELECT game_name, ig_tick, ig_date, force
FROM last_data
QUALIFY row_number() OVER (PARTITION BY game_name, force ORDER BY ig_tick, ig_date) = 1
