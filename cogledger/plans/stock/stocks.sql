-- The INPUT reading less the OUTPUT reading, at ticks that have both.
-- uses: readings
SELECT game_name, force, data_type, data_name, ig_tick,
    made.amount AS input_amount, used.amount AS output_amount, made.amount - used.amount AS stock
FROM readings made
JOIN readings used USING (game_name, force, data_type, data_name, ig_tick)
WHERE made.data_subtype = 'INPUT' AND used.data_subtype = 'OUTPUT'
