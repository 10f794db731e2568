-- uses: waiting_facts
SELECT * FROM raw_data UNION ALL SELECT * FROM waiting_facts
