-- uses: replace_import
SELECT stage, game_name, date, count(*) AS facts,
    count(DISTINCT (force, ig_date, ig_tick, data_type, data_subtype, data_name, value))
        AS distinct_facts,
    count(*) - count(value) AS null_values, max(ig_tick) AS last_tick
FROM (
    SELECT *, unnest(['created', 'stopped']) AS stage FROM raw_data
    UNION ALL BY NAME
    SELECT *, unnest(['replaced', 'merged']) AS stage FROM replace_import
)
GROUP BY ALL
