-- uses: outcomes
SELECT game_name, date, force, data_type, data_name, ig_tick,
    max(coalesce(TRY_CAST(
        regexp_extract(value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE
    ), 0)) AS amount,
    count(*) AS tokens,
    count(*) FILTER (data_subtype IS NULL) AS dropped
FROM outcomes
WHERE source = 'log' AND data_type IN ('LAUNCHED', 'ROCKETS', 'EVOLUTION')
    AND token NOT LIKE '%:%:%'
GROUP BY ALL
