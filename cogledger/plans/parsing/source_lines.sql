-- The waiting lines of both files. Lines of one import share a load_id.
SELECT {'game': game_name, 'date': date} AS load_id, *
FROM (
    SELECT 'log' AS source, game_name, date, line_pos, line FROM log_lines
    UNION ALL
    SELECT 'tech', game_name, date, line_pos, line FROM tech_lines
)
