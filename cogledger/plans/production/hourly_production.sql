-- uses: readings
SELECT *,
    closing - lag(closing) OVER (
        PARTITION BY game_name, force, data_type, data_subtype, data_name ORDER BY game_hour
    ) AS gain
FROM (
    SELECT game_name, force, data_type, data_subtype, data_name,
        floor(ig_tick / 216000)::BIGINT AS game_hour, count(*) AS readings,
        min(amount) AS lowest, max(amount) AS highest, arg_max(amount, ig_tick) AS closing
    FROM readings
    WHERE data_type IN ('SOLID', 'FLUID')
    GROUP BY ALL
)
