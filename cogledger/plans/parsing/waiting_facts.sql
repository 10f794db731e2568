-- uses: log_facts, tech_facts
SELECT * FROM log_facts UNION ALL SELECT * FROM tech_facts
