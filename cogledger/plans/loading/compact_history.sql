WITH imports AS (
    SELECT *, lag(date) OVER by_date AS prev_date, lead(date) OVER by_date AS next_date
    FROM (SELECT DISTINCT game_name, date FROM raw_data)
    WINDOW by_date AS (PARTITION BY game_name ORDER BY date)
), held AS (
    SELECT *,
        (lag(date) OVER same_fact = prev_date) IS NOT TRUE AS opens,
        (lead(date) OVER same_fact = next_date) IS NOT TRUE AS closes
    FROM (SELECT *, count(*) AS copies FROM raw_data GROUP BY ALL)
    JOIN imports USING (game_name, date)
    WINDOW same_fact AS (
        PARTITION BY game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value,
            copies
        ORDER BY date
    )
)
SELECT game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value, copies,
    date AS valid_from,
    if(closes, next_date, lead(next_date) OVER same_fact) AS valid_to
FROM held
WHERE opens OR closes
WINDOW same_fact AS (
    PARTITION BY game_name, force, ig_date, ig_tick, data_type, data_subtype, data_name, value
    ORDER BY date
)
QUALIFY opens
