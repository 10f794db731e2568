-- The lines of the loader calls, to be parsed in place of the waiting lines.
-- uses: read_lines
SELECT request_id AS load_id, source, game_name, date, line_no AS line_pos, line FROM read_lines
