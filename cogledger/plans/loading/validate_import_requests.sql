-- uses: checked_requests, upload_lines
WITH sizes AS (
    SELECT path, count(line_no) AS lines
    FROM upload_files
    LEFT JOIN upload_lines USING (path)
    GROUP BY path
)
SELECT request_id, status,
    (SELECT lines FROM sizes WHERE path = log_path) AS log_line_count,
    (SELECT lines FROM sizes WHERE path = tech_path) AS tech_line_count,
    status = 'ok' AND count(*) OVER (PARTITION BY game_name, date, status) > 1 AS merges
FROM checked_requests
