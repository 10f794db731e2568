-- uses: tree_elements
WITH imports AS (
    SELECT game_name, date, sum(copies)::BIGINT AS facts, count(*) AS distinct_facts,
        count(DISTINCT force) AS forces, min(ig_tick) AS first_tick, max(ig_tick) AS last_tick,
        bool_and(copies > 1) AS loaded_twice
    FROM (SELECT *, count(*) AS copies FROM raw_data GROUP BY ALL)
    GROUP BY ALL
)
SELECT game_name, date, row_number() OVER by_date AS import_no, facts, distinct_facts, forces,
    first_tick, last_tick, last_tick - lag(last_tick) OVER by_date AS tick_advance,
    has_tree IS NULL AS lacks_tree, loaded_twice,
    date = max(date) OVER (PARTITION BY game_name) AS is_latest
FROM imports
LEFT JOIN (SELECT DISTINCT game_name, date, true AS has_tree FROM tree_elements)
    USING (game_name, date)
WINDOW by_date AS (PARTITION BY game_name ORDER BY date)
