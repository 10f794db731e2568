-- uses: tree_elements
WITH steps AS (
    SELECT *, lag(date) OVER (PARTITION BY game_name ORDER BY date) AS prev_date
    FROM (SELECT DISTINCT game_name, date FROM tree_elements)
    QUALIFY prev_date IS NOT NULL
), later AS (
    SELECT game_name, date, data_subtype, research, target, prev_date
    FROM steps
    JOIN tree_elements USING (game_name, date)
), earlier AS (
    SELECT game_name, date, data_subtype, research, target, prev_date
    FROM steps
    JOIN (SELECT * RENAME (date AS prev_date) FROM tree_elements) USING (game_name, prev_date)
)
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
