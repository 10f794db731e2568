-- uses: outcomes
SELECT game_name, date,
    count(*) FILTER (reason IS NULL AND source = 'log') AS log_facts,
    count(*) FILTER (reason IS NULL AND source = 'tech') AS tech_facts,
    count(*) FILTER (reason IN ('bad_clock', 'short_line', 'bad_header')) AS rejected_lines,
    count(*) FILTER (reason IN ('no_type', 'no_subtype', 'bad_pair', 'no_context'))
        AS rejected_tokens,
    max(ig_tick) FILTER (reason IS NULL) AS last_tick
FROM (SELECT DISTINCT game_name, date FROM source_lines)
LEFT JOIN outcomes USING (game_name, date)
GROUP BY ALL
