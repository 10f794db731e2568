-- The distinct prerequisite edges of each game's latest import.
-- uses: last_data
SELECT DISTINCT game_name, data_name AS research, value AS prerequisite
FROM last_data
WHERE data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE' AND value IS NOT NULL
