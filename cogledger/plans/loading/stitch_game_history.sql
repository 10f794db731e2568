-- uses: log_facts
WITH remaining AS (
    SELECT * FROM (
        SELECT *, 'stored' AS source FROM raw_data UNION ALL SELECT *, 'waiting' FROM log_facts
    )
    WHERE NOT (data_type = 'RESEARCH' AND data_subtype = 'PREREQUISITE')
        AND NOT (data_type = 'UNLOCKED' AND data_subtype IN ('SOLID', 'FLUID'))
), pieces AS (
    SELECT game_name, date, source, min(ig_tick) AS first_tick, max(ig_tick) AS last_tick
    FROM remaining GROUP BY ALL
)
SELECT * FROM remaining fact WHERE NOT EXISTS (
    FROM pieces newer
    WHERE newer.game_name = fact.game_name AND fact.ig_tick BETWEEN first_tick AND last_tick
        AND (newer.date > fact.date OR newer.date = fact.date AND newer.source > fact.source)
)
