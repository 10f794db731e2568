-- uses: research_timeline
WITH steps AS (
    SELECT step_no::INTEGER AS opening_length, ig_tick,
        string_agg(research, ';') OVER (PARTITION BY game_name, force ORDER BY step_no) AS opening
    FROM research_timeline
    WHERE step_no <= 5
)
SELECT opening_length, opening, count(*) AS forces,
    count(*) / sum(count(*)) OVER (PARTITION BY opening_length) AS share,
    min(ig_tick) AS best_tick, avg(ig_tick) AS mean_tick
FROM steps
GROUP BY opening_length, opening
