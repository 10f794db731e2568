-- uses: stocks
SELECT *, max(stock) OVER series AS peak_stock,
    first_value(ig_tick) OVER (series ORDER BY stock DESC, ig_tick) AS peak_tick
FROM stocks
WINDOW series AS (PARTITION BY game_name, force, data_type, data_name)
QUALIFY ig_tick = max(ig_tick) OVER series
