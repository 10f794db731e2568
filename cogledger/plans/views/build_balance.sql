-- uses: all_balances
SELECT * EXCLUDE (data_type) FROM all_balances WHERE data_type = 'BUILD'
