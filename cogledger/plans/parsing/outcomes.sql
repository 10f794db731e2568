-- Every data token as a fact or with the reason for its rejection, and every rejected line.
-- uses: data_tokens
WITH last_lines AS (
    SELECT load_id, force, ig_date, ig_tick
    FROM checked_lines
    WHERE source = 'log' AND reason IS NULL
    QUALIFY line_pos = max(line_pos) OVER (PARTITION BY load_id)
)
SELECT * EXCLUDE (research),
    if(contains(token, ':'), string_split(token, ':')[1], data_type) AS data_name,
    string_split(token, ':')[-1] AS value,
    CASE
        WHEN data_type IS NULL THEN 'no_type'
        WHEN data_subtype IS NULL THEN 'no_subtype'
        WHEN token LIKE '%:%:%' THEN 'bad_pair'
    END AS reason
FROM data_tokens
WHERE source = 'log'
UNION ALL BY NAME
SELECT load_id, source, game_name, date, line_pos, line, token, field_no,
    last_lines.force, last_lines.ig_date, last_lines.ig_tick,
    data_type, coalesce(data_subtype, 'None') AS data_subtype,
    research AS data_name, token AS value,
    CASE
        WHEN data_type IS NULL THEN 'no_type'
        WHEN last_lines.ig_tick IS NULL THEN 'no_context'
    END AS reason
FROM data_tokens
LEFT JOIN last_lines USING (load_id)
WHERE source = 'tech'
UNION ALL BY NAME
SELECT load_id, source, game_name, date, line_pos, line, reason
FROM checked_lines
WHERE reason IS NOT NULL
