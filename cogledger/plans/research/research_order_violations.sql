-- uses: completions, edges
SELECT game_name, force, research, prerequisite, ig_tick AS research_tick, prerequisite_tick,
    if(prerequisite_tick IS NULL, 'missing', 'later') AS problem
FROM completions
JOIN edges USING (game_name, research)
LEFT JOIN (
    SELECT game_name, force, research AS prerequisite, ig_tick AS prerequisite_tick FROM completions
) USING (game_name, force, prerequisite)
WHERE prerequisite_tick IS NULL OR prerequisite_tick > ig_tick
