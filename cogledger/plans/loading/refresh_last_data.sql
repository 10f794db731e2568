-- uses: append_import
SELECT * FROM append_import QUALIFY date = max(date) OVER (PARTITION BY game_name)
