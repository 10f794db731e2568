-- Each live message once, to be parsed in place of the waiting lines.
SELECT DISTINCT message_id AS load_id, 'log' AS source, game_name,
    coalesce(sent_at, received_at) AS date, 1 AS line_pos, line, sent_at, received_at
FROM live_lines
