-- uses: parsed_amounts
SELECT date, game_name, force, ig_tick, made.ig_date, data_type, data_name,
    made.value AS input, used.value AS output, made.amount - used.amount AS stock
FROM parsed_amounts made
JOIN parsed_amounts used USING (date, game_name, force, ig_tick, data_type, data_name)
WHERE data_type IN ('SOLID', 'FLUID', 'KILLS', 'BUILD')
    AND made.data_subtype = 'INPUT' AND used.data_subtype = 'OUTPUT'
