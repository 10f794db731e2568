-- uses: scalar_series
SELECT game_name, force, min(ig_tick) AS first_tick,
    rank() OVER (ORDER BY min(ig_tick)) AS place,
    rank() OVER (PARTITION BY game_name ORDER BY min(ig_tick)) AS place_in_game
FROM scalar_series
WHERE data_type = 'ROCKETS' AND amount >= 1
GROUP BY game_name, force
