-- uses: message_lines as source_lines, parsed_amounts
SELECT game_name, force, ig_tick, data_type, data_name,
    made.load_id AS input_message_id, used.load_id AS output_message_id,
    made.value AS input, used.value AS output, made.amount - used.amount AS stock
FROM parsed_amounts made
JOIN parsed_amounts used USING (game_name, force, ig_tick, data_type, data_name)
WHERE data_type IN ('SOLID', 'FLUID', 'KILLS', 'BUILD')
    AND made.data_subtype = 'INPUT' AND used.data_subtype = 'OUTPUT'
