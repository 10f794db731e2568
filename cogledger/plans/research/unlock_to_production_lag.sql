-- uses: earned_unlocks, readings
SELECT kind, target, count(*) AS unlocked, count(start_tick) AS started,
    count(*) FILTER (start_tick < unlock_tick) AS started_early,
    avg(start_tick - unlock_tick) AS mean_lag_ticks
FROM earned_unlocks
LEFT JOIN (
    SELECT game_name, force, data_type AS kind, data_name AS target, min(ig_tick) AS start_tick
    FROM readings
    WHERE data_subtype = 'INPUT' AND amount > 0
    GROUP BY ALL
) USING (game_name, force, kind, target)
GROUP BY ALL
