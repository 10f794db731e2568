-- uses: taxonomy
WITH measured AS (
    SELECT *, regexp_extract(value, '^[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS prefix
    FROM raw_data
    LEFT JOIN taxonomy ON data_type = type_name
)
SELECT game_name, data_type, data_subtype,
    coalesce(list_contains(subtypes, data_subtype), false) AS in_taxonomy, count(*) AS facts,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (prefix <> '' AND prefix = value) AS clean_numbers,
    count(*) FILTER (prefix <> '' AND prefix <> value) AS prefix_numbers,
    count(*) FILTER (prefix = '') AS non_numbers
FROM measured
GROUP BY ALL
