-- The rows of the analysis table, with values as numbers.
-- uses: hourly_production, current_stock, research_timeline, last_update
WITH measures AS (
    SELECT *, game_hour * 216000 AS ig_tick, 'FLOW' AS analysis_type, 'HOUR' AS analysis_subtype,
        unnest(['closing', 'gain']) AS analysis_name, unnest([closing, gain]) AS value
    FROM hourly_production
    UNION ALL BY NAME
    SELECT *, 'NET' AS data_subtype, 'BALANCE' AS analysis_type, 'CURRENT' AS analysis_subtype,
        unnest(['stock', 'peak_stock', 'used_share']) AS analysis_name,
        unnest([stock, peak_stock, if(input_amount > 0, output_amount / input_amount, NULL)])
            AS value
    FROM current_stock
    UNION ALL BY NAME
    SELECT *, 'RESEARCH' AS data_type, 'COMPLETED' AS data_subtype, research AS data_name,
        'PROGRESS' AS analysis_type, 'RESEARCH' AS analysis_subtype,
        unnest(['step_no', 'minutes_taken']) AS analysis_name,
        unnest([step_no, ticks_taken / 3600]) AS value
    FROM research_timeline
)
SELECT date, game_name, force,
    format('{}:{}:{}', ig_tick // 216000, ig_tick // 3600 % 60, ig_tick // 60 % 60) AS ig_date,
    ig_tick, data_type, data_subtype, data_name,
    analysis_type, analysis_subtype, analysis_name, value
FROM measures
JOIN last_update USING (game_name)
WHERE value IS NOT NULL
