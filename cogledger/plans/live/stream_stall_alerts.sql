-- uses: message_lines as source_lines, parsed_amounts
SELECT *, lag(ig_tick) OVER counter AS prev_tick, lag(amount) OVER counter AS prev_amount,
    coalesce(amount > 0 AND amount = lag(amount) OVER counter, false) AS stalled
FROM (
    SELECT game_name, force, data_type, data_name, ig_tick, max(amount) AS amount
    FROM parsed_amounts
    WHERE data_type IN ('SOLID', 'FLUID') AND data_subtype = 'INPUT'
    GROUP BY ALL
)
WINDOW counter AS (PARTITION BY game_name, force, data_type, data_name ORDER BY ig_tick)
QUALIFY lead(ig_tick) OVER counter IS NULL
