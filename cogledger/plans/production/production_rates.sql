-- uses: readings
SELECT *, gain * 3600 / (ig_tick - prev_tick) AS per_minute
FROM (
    SELECT * EXCLUDE (amount),
        lag(ig_tick) OVER counter AS prev_tick, amount - lag(amount) OVER counter AS gain
    FROM readings
    WINDOW counter AS (
        PARTITION BY game_name, force, data_type, data_subtype, data_name ORDER BY ig_tick
    )
)
WHERE prev_tick IS NOT NULL
