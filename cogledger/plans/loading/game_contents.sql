-- What each game's exported folder must hold.
SELECT game_name, count(DISTINCT date) AS imports, count(*) AS facts,
    count(*) FILTER (value IS NULL) AS null_values, min(date) AS first_date, max(date) AS last_date
FROM raw_data
GROUP BY game_name
