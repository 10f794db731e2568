-- Each research paired with itself and with all that it needs.
-- uses: prerequisite_closure, tree_researches
SELECT game_name, research, prerequisite FROM prerequisite_closure
UNION
SELECT game_name, research, research FROM tree_researches
