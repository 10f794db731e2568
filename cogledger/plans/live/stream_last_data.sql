-- uses: last_data
SELECT * FROM last_data
