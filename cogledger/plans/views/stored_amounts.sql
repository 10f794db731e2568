-- The stored facts, each with its value's number.
SELECT *,
    CASE WHEN value IS NOT NULL THEN coalesce(TRY_CAST(
        regexp_extract(value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE
    ), 0) END AS amount
FROM raw_data
