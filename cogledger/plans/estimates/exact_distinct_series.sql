-- The true counts that the sketches estimate.
SELECT grain, period, count(*) AS facts, count(DISTINCT game_name) AS games,
    count(DISTINCT (game_name, force)) AS forces,
    count(DISTINCT (game_name, force, data_type, data_subtype, data_name)) AS series
FROM (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
        unnest([strftime(date, '%Y-%m-%d'), strftime(date, '%Y-%m'), 'all']) AS period
    FROM raw_data
)
GROUP BY ALL
