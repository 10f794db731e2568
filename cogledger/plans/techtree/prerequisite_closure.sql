-- uses: edges
WITH RECURSIVE paths(game_name, research, prerequisite, hops)
USING KEY (game_name, research, prerequisite) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.game_name, p.research, e.prerequisite, p.hops + 1
    FROM paths p
    JOIN edges e ON e.game_name = p.game_name AND e.research = p.prerequisite
    ANTI JOIN recurring.paths known ON known.game_name = p.game_name
        AND known.research = p.research AND known.prerequisite = e.prerequisite
)
SELECT * FROM paths
