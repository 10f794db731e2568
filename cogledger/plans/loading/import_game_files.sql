-- uses: requested_lines as source_lines, waiting_facts
SELECT * FROM waiting_facts
