-- Every pair of an INPUT and an OUTPUT fact of one name at one moment.
-- uses: stored_amounts
SELECT date, game_name, force, ig_tick, made.ig_date, data_type, data_name,
    made.value AS input, used.value AS output, made.amount - used.amount AS stock
FROM stored_amounts made
JOIN stored_amounts used USING (date, game_name, force, ig_tick, data_type, data_name)
WHERE made.data_subtype = 'INPUT' AND used.data_subtype = 'OUTPUT'
