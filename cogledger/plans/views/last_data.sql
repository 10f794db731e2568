SELECT * FROM raw_data QUALIFY date = max(date) OVER (PARTITION BY game_name)
