-- Each counter's reading at its greatest tick.
-- uses: readings
SELECT game_name, force, data_type, data_subtype, data_name, arg_max(amount, ig_tick) AS amount
FROM readings
GROUP BY ALL
