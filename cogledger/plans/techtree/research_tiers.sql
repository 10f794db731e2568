-- uses: requirements
WITH RECURSIVE free AS (
    SELECT * FROM tree_researches
    EXCEPT
    SELECT game_name, research
    FROM requirements
    SEMI JOIN (SELECT * FROM prerequisite_closure WHERE research = prerequisite)
        USING (game_name, prerequisite)
), heights(game_name, research, height) AS (
    SELECT *, 0 FROM free
    UNION
    SELECT e.game_name, e.research, h.height + 1
    FROM heights h
    JOIN edges e ON e.game_name = h.game_name AND e.prerequisite = h.research
    JOIN free f ON f.game_name = e.game_name AND f.research = e.research
), tiers AS (
    SELECT game_name, research, max(height) AS tier FROM heights GROUP BY ALL
), deepest AS (
    SELECT e.game_name, e.research,
        first(e.prerequisite ORDER BY t.tier DESC, e.prerequisite) AS prerequisite
    FROM edges e
    JOIN tiers t ON t.game_name = e.game_name AND t.research = e.prerequisite
    GROUP BY ALL
)
SELECT game_name, research, tier IS NULL AS blocked, tier,
    CASE WHEN tier > 0 THEN prerequisite END AS deepest_prerequisite
FROM tree_researches
LEFT JOIN tiers USING (game_name, research)
LEFT JOIN deepest USING (game_name, research)
