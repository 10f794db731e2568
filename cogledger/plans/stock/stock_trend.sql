-- uses: stocks
SELECT *,
    CASE WHEN last_stock > 0 AND slope_per_hour < -0.001 THEN last_stock / -slope_per_hour END
        AS hours_left
FROM (
    SELECT game_name, force, data_type, data_name, count(*) AS points,
        regr_slope(stock, ig_tick / 216000) AS slope_per_hour, arg_max(stock, ig_tick) AS last_stock
    FROM stocks
    WHERE data_type IN ('SOLID', 'FLUID')
    GROUP BY ALL
)
WHERE points >= 2
