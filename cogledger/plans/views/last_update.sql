-- uses: last_data
SELECT DISTINCT date, game_name FROM last_data
