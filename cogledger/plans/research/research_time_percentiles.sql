-- uses: completions
SELECT research, count(*) AS forces, count(DISTINCT game_name) AS games,
    count(*) / (SELECT count(DISTINCT (game_name, force)) FROM completions) AS adoption,
    min(ig_tick) AS min_tick, quantile_cont(ig_tick, 0.1) AS p10_tick,
    quantile_cont(ig_tick, 0.5) AS median_tick, quantile_cont(ig_tick, 0.9) AS p90_tick,
    max(ig_tick) AS max_tick
FROM completions
GROUP BY research
