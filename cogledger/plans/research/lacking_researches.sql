-- For each force with a completion, the researches of its game that it has not finished.
-- uses: completions, tree_researches
SELECT game_name, force, research
FROM (SELECT DISTINCT game_name, force FROM completions)
JOIN tree_researches USING (game_name)
EXCEPT
SELECT game_name, force, research FROM completions
