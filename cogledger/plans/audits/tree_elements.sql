-- The distinct elements of every import's tech tree.
SELECT DISTINCT game_name, date, data_subtype, data_name AS research, value AS target
FROM raw_data
WHERE data_type || '/' || data_subtype
        IN ('RESEARCH/PREREQUISITE', 'UNLOCKED/SOLID', 'UNLOCKED/FLUID')
    AND value IS NOT NULL AND data_name <> data_type
