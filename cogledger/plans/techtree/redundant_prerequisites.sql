-- One search per edge, which may take any edge but that one.
-- uses: edges
WITH RECURSIVE searches(game_name, research, prerequisite, reached, hops)
USING KEY (game_name, research, prerequisite, reached) AS (
    SELECT *, research, 0 FROM edges WHERE research <> prerequisite
    UNION ALL
    SELECT DISTINCT s.game_name, s.research, s.prerequisite, e.prerequisite, s.hops + 1
    FROM searches s
    JOIN edges e ON e.game_name = s.game_name AND e.research = s.reached
    ANTI JOIN recurring.searches known ON known.game_name = s.game_name
        AND known.research = s.research AND known.prerequisite = s.prerequisite
        AND known.reached = e.prerequisite
    WHERE e.research <> s.research OR e.prerequisite <> s.prerequisite
)
SELECT game_name, research, prerequisite, hops AS detour_hops
FROM searches
WHERE reached = prerequisite
