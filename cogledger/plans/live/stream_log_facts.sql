-- uses: message_lines as source_lines, outcomes
SELECT load_id AS message_id, field_no, game_name, received_at, force, ig_date, ig_tick,
    data_type, data_subtype, data_name, value
FROM outcomes
WHERE reason IS NULL
