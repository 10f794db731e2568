-- uses: checked_requests, upload_lines
SELECT request_id, source, line_no, game_name, date, line
FROM (
    SELECT *, unnest(['log', 'tech']) AS source, unnest([log_path, tech_path]) AS path
    FROM checked_requests
    WHERE status = 'ok'
)
JOIN upload_lines USING (path)
