-- uses: final_readings
SELECT game_name, force, data_type,
    (row_number() OVER (kind ORDER BY amount DESC, data_name))::INTEGER AS place,
    data_name, amount AS produced, amount / sum(amount) OVER kind AS share
FROM final_readings
WHERE data_type IN ('SOLID', 'FLUID') AND data_subtype = 'INPUT' AND amount > 0
WINDOW kind AS (PARTITION BY game_name, force, data_type)
QUALIFY place <= 5
