-- uses: completions, unlocks
SELECT game_name, force, kind, target, ig_tick AS unlock_tick, research
FROM completions
JOIN unlocks USING (game_name, research)
QUALIFY row_number()
    OVER (PARTITION BY game_name, force, kind, target ORDER BY ig_tick, research) = 1
