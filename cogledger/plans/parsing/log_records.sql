-- uses: checked_lines
SELECT game_name, date, line_pos, ig_date, ig_tick, force,
    (len(fields) - 3)::INTEGER AS token_count,
    CASE WHEN token_count > 0 THEN array_to_string(fields[4:], ';') END AS tokens
FROM checked_lines
WHERE source = 'log' AND reason IS NULL
