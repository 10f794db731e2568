WITH sides AS (
    SELECT date, game_name, force, ig_tick, data_type, data_name, data_subtype,
        count(*) AS facts, count(DISTINCT [value]) AS different_values
    FROM raw_data
    WHERE data_type IN ('SOLID', 'FLUID', 'KILLS', 'BUILD')
    GROUP BY ALL
)
SELECT date, game_name, force, ig_tick, data_type, data_name,
    coalesce(made.facts, 0) AS inputs, coalesce(used.facts, 0) AS outputs,
    inputs * outputs AS balance_rows,
    CASE
        WHEN outputs = 0 THEN 'input_only'
        WHEN inputs = 0 THEN 'output_only'
        WHEN made.different_values > 1 OR used.different_values > 1 THEN 'conflicting'
        ELSE 'repeated'
    END AS problem
FROM (SELECT * FROM sides WHERE data_subtype = 'INPUT') made
FULL JOIN (SELECT * FROM sides WHERE data_subtype = 'OUTPUT') used
    USING (date, game_name, force, ig_tick, data_type, data_name)
WHERE inputs <> 1 OR outputs <> 1
