-- The items and fluids that each research of a game unlocks.
-- uses: last_data
SELECT DISTINCT game_name, data_name AS research, data_subtype AS kind, value AS target
FROM last_data
WHERE data_type = 'UNLOCKED' AND data_subtype IN ('SOLID', 'FLUID') AND value IS NOT NULL
