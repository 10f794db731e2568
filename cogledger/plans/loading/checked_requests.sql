-- Each loader call with the first thing that it lacks, or 'ok'.
SELECT *,
    CASE
        WHEN game_name IS NULL OR log_path IS NULL OR tech_path IS NULL THEN 'missing_argument'
        WHEN log_path NOT IN (SELECT path FROM upload_files) THEN 'missing_log'
        WHEN tech_path NOT IN (SELECT path FROM upload_files) THEN 'missing_tech'
        ELSE 'ok'
    END AS status
FROM import_requests
