-- uses: stored_amounts, parsed_amounts
WITH counted AS (
    SELECT *, true AS stored FROM stored_amounts
    UNION ALL BY NAME
    SELECT *, false AS stored FROM parsed_amounts
)
SELECT game_name, force, data_type, data_subtype, data_name, date, ig_tick, amount,
    CASE
        WHEN stored THEN 'kept'
        WHEN bool_or(stored) OVER counter THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM counted
WHERE data_type IN ('SOLID', 'FLUID', 'KILLS', 'BUILD') AND data_subtype IN ('INPUT', 'OUTPUT')
    AND amount IS NOT NULL
WINDOW counter AS (PARTITION BY game_name, force, data_type, data_subtype, data_name)
QUALIFY row_number() OVER (counter ORDER BY date DESC, ig_tick DESC, amount DESC, stored DESC) = 1
