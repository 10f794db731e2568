-- uses: completions
SELECT game_name, force, research, ig_tick, row_number() OVER in_order AS step_no,
    lag(research) OVER in_order AS prev_research,
    ig_tick - lag(ig_tick) OVER in_order AS ticks_taken, times_logged
FROM completions
WINDOW in_order AS (PARTITION BY game_name, force ORDER BY ig_tick, research)
