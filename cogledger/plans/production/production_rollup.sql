-- uses: final_readings
SELECT
    CASE grouping(game_name, force, data_name)
        WHEN 1 THEN 'force' WHEN 3 THEN 'game' WHEN 6 THEN 'name' ELSE 'all'
    END AS grain,
    data_type, game_name, force, data_name, count(*) AS counters,
    coalesce(sum(amount) FILTER (data_subtype = 'INPUT'), 0) AS total_input,
    coalesce(sum(amount) FILTER (data_subtype = 'OUTPUT'), 0) AS total_output
FROM final_readings
GROUP BY data_type, GROUPING SETS ((game_name, force), (game_name), (data_name), ())
