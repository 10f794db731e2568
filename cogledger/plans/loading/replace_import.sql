-- uses: waiting_facts
SELECT * FROM waiting_facts
UNION ALL BY NAME
SELECT * FROM raw_data ANTI JOIN waiting_facts USING (game_name, date)
