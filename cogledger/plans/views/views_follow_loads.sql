-- uses: append_import
WITH staged AS (
    SELECT *, max(date) OVER (PARTITION BY stage, game_name) AS latest_date,
        data_type || '/' || data_subtype AS kind
    FROM (SELECT *, 'before' AS stage FROM raw_data UNION ALL SELECT *, 'after' FROM append_import)
), latest AS (
    SELECT stage, game_name, latest_date, 1::BIGINT AS last_update, count(*) AS last_data,
        count(DISTINCT force) AS forces,
        count(*) FILTER (kind = 'RESEARCH/COMPLETED') AS completed_researches,
        count(*) FILTER (kind = 'RESEARCH/PREREQUISITE') AS researches_prerequisites,
        count(*) FILTER (kind = 'UNLOCKED/SOLID') AS unlocked_items,
        count(*) FILTER (kind = 'UNLOCKED/FLUID') AS unlocked_fluids,
        count(*) FILTER (kind = 'UNLOCKED/RECIPE') AS unlocked_recipes,
        count(*) FILTER (kind = 'UNLOCKED/GIVEN_ITEM') AS unlocked_gifts,
        count(*) FILTER (kind = 'UNLOCKED/TURRET_ATTACK') AS unlocked_turret_attack,
        count(*) FILTER (kind = 'UNLOCKED/GUN_SPEED') AS unlocked_gun_speed,
        count(*) FILTER (kind = 'UNLOCKED/OTHERS') AS unlocked_others,
        count(*) FILTER (data_type = 'UNLOCKED') AS unlocked_all
    FROM staged WHERE date = latest_date GROUP BY ALL
), moments AS (
    SELECT stage, game_name, data_type,
        count(*) FILTER (data_subtype = 'INPUT') * count(*) FILTER (data_subtype = 'OUTPUT') AS pairs
    FROM staged GROUP BY stage, game_name, data_type, date, force, ig_tick, data_name
)
SELECT stage, game_name, view_name, row_count, latest_date
FROM (
    UNPIVOT latest ON COLUMNS(* EXCLUDE (stage, game_name, latest_date))
    INTO NAME view_name VALUE row_count
)
UNION ALL
SELECT stage, game_name, view_name, sum(if(data_type = view_name, pairs, 0))::BIGINT, latest_date
FROM (SELECT *, unnest(['SOLID', 'FLUID', 'KILLS', 'BUILD']) AS view_name FROM moments)
JOIN latest USING (stage, game_name)
GROUP BY ALL
