-- The facts of log lines, each with its value's number.
-- uses: outcomes
SELECT *,
    coalesce(TRY_CAST(
        regexp_extract(value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE
    ), 0) AS amount
FROM outcomes
WHERE source = 'log' AND reason IS NULL
