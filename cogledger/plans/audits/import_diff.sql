WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY game_name ORDER BY date DESC) AS age
    FROM raw_data
    QUALIFY count(DISTINCT date) OVER (PARTITION BY game_name) >= 2
), counted AS (
    SELECT game_name, force, ig_tick, data_type, data_subtype, data_name, value,
        count(*) FILTER (age = 2) AS old_copies, count(*) FILTER (age = 1) AS new_copies
    FROM aged
    WHERE data_type || '/' || data_subtype
        NOT IN ('RESEARCH/PREREQUISITE', 'UNLOCKED/SOLID', 'UNLOCKED/FLUID')
    GROUP BY ALL
)
SELECT *,
    CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END
        AS change
FROM counted
WHERE old_copies <> new_copies
