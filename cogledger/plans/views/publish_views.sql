-- uses: last_update, last_data, forces, completed_researches, researches_prerequisites
-- uses: unlocked_items, unlocked_fluids, unlocked_recipes, unlocked_gifts
-- uses: unlocked_turret_attack, unlocked_gun_speed, unlocked_others, unlocked_all
-- uses: solid_balance, fluid_balance, kills_balance, build_balance
WITH contents(view_name, games) AS (
    SELECT 'last_update', list(game_name) FROM last_update
    UNION ALL SELECT 'last_data', list(game_name) FROM last_data
    UNION ALL SELECT 'forces', list(game_name) FROM forces
    UNION ALL SELECT 'completed_researches', list(game_name) FROM completed_researches
    UNION ALL SELECT 'researches_prerequisites', list(game_name) FROM researches_prerequisites
    UNION ALL SELECT 'unlocked_items', list(game_name) FROM unlocked_items
    UNION ALL SELECT 'unlocked_fluids', list(game_name) FROM unlocked_fluids
    UNION ALL SELECT 'unlocked_recipes', list(game_name) FROM unlocked_recipes
    UNION ALL SELECT 'unlocked_gifts', list(game_name) FROM unlocked_gifts
    UNION ALL SELECT 'unlocked_turret_attack', list(game_name) FROM unlocked_turret_attack
    UNION ALL SELECT 'unlocked_gun_speed', list(game_name) FROM unlocked_gun_speed
    UNION ALL SELECT 'unlocked_others', list(game_name) FROM unlocked_others
    UNION ALL SELECT 'unlocked_all', list(game_name) FROM unlocked_all
    UNION ALL SELECT 'SOLID', list(game_name) FROM solid_balance
    UNION ALL SELECT 'FLUID', list(game_name) FROM fluid_balance
    UNION ALL SELECT 'KILLS', list(game_name) FROM kills_balance
    UNION ALL SELECT 'BUILD', list(game_name) FROM build_balance
)
SELECT game_name, view_name, count(held) AS row_count
FROM (
    SELECT game_name, unnest((SELECT list(view_name) FROM contents)) AS view_name FROM last_update
)
LEFT JOIN (SELECT view_name, unnest(games) AS game_name, true AS held FROM contents)
    USING (game_name, view_name)
GROUP BY ALL
