-- uses: production_rates
WITH evolution AS (
    SELECT game_name, ig_tick, max(amount) AS strength
    FROM latest_amounts
    WHERE data_type = 'EVOLUTION' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT data_name,
    if(strength IS NULL, -1, least(9, greatest(0, floor(strength * 10))))::INTEGER AS band,
    count(*) AS intervals, sum(gain) AS kills, sum(ig_tick - prev_tick) / 3600 AS minutes,
    sum(gain) / (sum(ig_tick - prev_tick) / 3600) AS kills_per_minute
FROM (SELECT * FROM production_rates WHERE data_type = 'KILLS' AND data_subtype = 'INPUT')
ASOF LEFT JOIN evolution USING (game_name, ig_tick)
GROUP BY ALL
