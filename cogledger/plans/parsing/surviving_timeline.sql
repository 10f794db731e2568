-- uses: log_records
WITH marked AS (
    SELECT game_name, date, line_pos, ig_tick,
        coalesce(ig_tick < lag(ig_tick) OVER in_file, false) AS rewind
    FROM log_records
    WINDOW in_file AS (PARTITION BY game_name, date ORDER BY line_pos)
)
SELECT *,
    count(*) FILTER (rewind) OVER in_file AS branch,
    coalesce(
        min(ig_tick) FILTER (rewind)
            OVER (in_file ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) <= ig_tick,
        false
    ) AS abandoned
FROM marked
WINDOW in_file AS (PARTITION BY game_name, date ORDER BY line_pos)
