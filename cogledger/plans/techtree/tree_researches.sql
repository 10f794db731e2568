-- The names at either end of a game's edges.
-- uses: edges
SELECT game_name, research FROM edges UNION SELECT game_name, prerequisite FROM edges
