-- uses: outcomes, surviving_timeline
SELECT date, game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value
FROM outcomes
JOIN surviving_timeline USING (game_name, date, line_pos, ig_tick)
WHERE source = 'log' AND reason IS NULL AND NOT abandoned
