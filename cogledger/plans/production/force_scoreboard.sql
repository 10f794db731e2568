-- uses: latest_amounts
WITH finals AS (
    SELECT *
    FROM latest_amounts
    WHERE value IS NOT NULL AND (data_type = 'LAUNCHED' OR data_subtype = 'INPUT')
    QUALIFY row_number() OVER (
        PARTITION BY game_name, force, data_type, data_name ORDER BY ig_tick DESC, amount DESC
    ) = 1
), spans AS (
    SELECT game_name, force, min(ig_tick) AS first_tick, max(ig_tick) AS last_tick,
        count(DISTINCT value) FILTER (data_type = 'RESEARCH' AND data_subtype = 'COMPLETED')
            AS researches
    FROM latest_amounts
    GROUP BY ALL
)
SELECT game_name, force, first_tick, last_tick, researches,
    coalesce(sum(amount) FILTER (data_type = 'SOLID'), 0) AS items_made,
    coalesce(sum(amount) FILTER (data_type = 'FLUID'), 0) AS fluids_made,
    coalesce(sum(amount) FILTER (data_type = 'KILLS'), 0) AS kills,
    coalesce(sum(amount) FILTER (data_type = 'BUILD'), 0) AS built,
    coalesce(sum(amount) FILTER (data_type = 'LAUNCHED'), 0) AS launched
FROM spans
LEFT JOIN finals USING (game_name, force)
GROUP BY ALL
