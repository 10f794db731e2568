-- uses: readings
WITH changes AS (
    SELECT *,
        CASE WHEN lead(amount) OVER counter <> amount THEN lead(ig_tick) OVER counter END
            AS changes_at
    FROM readings
    WHERE data_type IN ('SOLID', 'FLUID') AND data_subtype = 'INPUT'
    WINDOW counter AS (PARTITION BY game_name, force, data_type, data_name ORDER BY ig_tick)
), marked AS (
    SELECT *,
        min(changes_at) OVER (
            PARTITION BY game_name, force, data_type, data_name ORDER BY ig_tick DESC
        ) AS next_tick
    FROM changes
)
SELECT game_name, force, data_type, data_name, min(ig_tick) AS start_tick, max(ig_tick) AS end_tick,
    count(*) AS readings, amount, next_tick
FROM marked
WHERE amount > 0
GROUP BY ALL
HAVING count(*) >= 2
