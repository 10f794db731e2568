-- uses: lacking_researches, requirements
SELECT game_name, force, research, count(*) AS required,
    count(*) FILTER (ig_tick IS NULL) AS remaining
FROM lacking_researches
JOIN requirements USING (game_name, research)
LEFT JOIN (SELECT * RENAME (research AS prerequisite) FROM completions)
    USING (game_name, force, prerequisite)
GROUP BY ALL
