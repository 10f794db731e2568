-- uses: production_rates
WITH rates AS (
    SELECT *, median(per_minute) OVER counter AS median_rate, count(*) OVER counter AS rate_count
    FROM production_rates
    WHERE data_type IN ('SOLID', 'FLUID') AND data_subtype = 'INPUT'
    WINDOW counter AS (PARTITION BY game_name, force, data_type, data_name)
), spreads AS (
    SELECT *,
        median(abs(per_minute - median_rate))
            OVER (PARTITION BY game_name, force, data_type, data_name) AS spread
    FROM rates
)
SELECT game_name, force, data_type, data_name, ig_tick, per_minute, median_rate,
    0.6745 * (per_minute - median_rate) / spread AS score
FROM spreads
WHERE rate_count >= 8 AND spread >= 0.001 AND abs(score) > 3.5
