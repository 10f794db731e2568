-- uses: outcomes
SELECT game_name, date, source, line_pos, line, token, reason FROM outcomes WHERE reason IS NOT NULL
