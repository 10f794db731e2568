-- uses: message_lines as source_lines, log_facts, unlocks
SELECT game_name, force, research, kind, target, min(ig_tick) AS ig_tick
FROM (SELECT * RENAME (value AS research) FROM log_facts)
JOIN unlocks USING (game_name, research)
WHERE data_type = 'RESEARCH' AND data_subtype = 'COMPLETED'
GROUP BY ALL
