-- uses: message_lines as source_lines, checked_lines
WITH gaps AS (
    SELECT *,
        date > lag(date) OVER (PARTITION BY game_name ORDER BY date) + INTERVAL 30 MINUTE AS opens
    FROM checked_lines
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game_name ORDER BY date) AS session_no
    FROM gaps
)
SELECT game_name, min(date) AS session_start, max(date) AS session_end, count(*) AS messages,
    min(ig_tick) FILTER (reason IS NULL) AS first_tick,
    max(ig_tick) FILTER (reason IS NULL) AS last_tick
FROM numbered
GROUP BY game_name, session_no
