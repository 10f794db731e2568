-- uses: data_tokens
SELECT source, game_name, date, line_pos, field_no, token, data_type, data_subtype FROM data_tokens
