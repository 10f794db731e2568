-- uses: stocks
WITH marked AS (
    SELECT *,
        min(ig_tick) FILTER (stock >= 0) OVER (
            PARTITION BY game_name, force, data_type, data_name ORDER BY ig_tick DESC
        ) AS recovered_tick
    FROM stocks
    WHERE data_type IN ('SOLID', 'FLUID')
)
SELECT game_name, force, data_type, data_name, min(ig_tick) AS start_tick, max(ig_tick) AS end_tick,
    count(*) AS points, min(stock) AS lowest_stock, recovered_tick
FROM marked
WHERE stock < 0
GROUP BY ALL
