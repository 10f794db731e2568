-- uses: message_lines as source_lines, checked_lines
SELECT game_name, date_trunc('hour', date) AS hour_start, count(*) AS messages,
    count(*) FILTER (line IS NULL) AS keep_alives,
    count(*) FILTER (line IS NOT NULL AND reason IS NOT NULL) AS bad_lines,
    count(*) FILTER (received_at > sent_at + INTERVAL 10 MINUTE) AS late_messages,
    max(ig_tick) FILTER (reason IS NULL) AS max_tick
FROM checked_lines
GROUP BY ALL
