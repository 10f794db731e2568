-- uses: requested_lines as source_lines, outcomes
SELECT request_id, if(status = 'ok', 'loaded', status) AS status,
    count(*) FILTER (reason IS NULL AND source = 'log') AS log_facts,
    count(*) FILTER (reason IS NULL AND source = 'tech') AS tech_facts,
    count(reason) AS rejections
FROM checked_requests
LEFT JOIN outcomes ON load_id = request_id
GROUP BY ALL
