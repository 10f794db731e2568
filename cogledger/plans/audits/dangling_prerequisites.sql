-- uses: tech_edges
SELECT game_name, date, target AS prerequisite, count(DISTINCT research) AS needed_by,
    min(research) AS first_research, count(*) AS mentions
FROM tech_edges
ANTI JOIN (SELECT game_name, date, research AS target FROM checked_lines WHERE source = 'tech')
    USING (game_name, date, target)
WHERE data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE'
GROUP BY ALL
