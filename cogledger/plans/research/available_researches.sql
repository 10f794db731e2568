-- uses: lacking_researches
SELECT game_name, force, research, count(prerequisite) AS prerequisites, max(ig_tick) AS ready_tick
FROM lacking_researches
LEFT JOIN edges USING (game_name, research)
LEFT JOIN (SELECT * RENAME (research AS prerequisite) FROM completions)
    USING (game_name, force, prerequisite)
GROUP BY ALL
HAVING count(prerequisite) = count(ig_tick)
