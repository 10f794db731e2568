-- uses: requirements, unlocks
SELECT game_name, r.prerequisite AS research, count(DISTINCT r.research) - 1 AS dependents,
    count(DISTINCT target) FILTER (kind = 'SOLID') AS gated_items,
    count(DISTINCT target) FILTER (kind = 'FLUID') AS gated_fluids
FROM requirements r
LEFT JOIN unlocks USING (game_name, research)
GROUP BY game_name, r.prerequisite
