-- The facts of each game's latest import, each with its value's number.
-- uses: stored_amounts
SELECT * FROM stored_amounts QUALIFY date = max(date) OVER (PARTITION BY game_name)
