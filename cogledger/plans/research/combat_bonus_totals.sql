-- uses: latest_amounts
SELECT *,
    sum(added) OVER (PARTITION BY game_name, force, data_subtype, data_name ORDER BY ig_tick)
        AS total
FROM (
    SELECT game_name, force, data_subtype, data_name, ig_tick,
        count(*) AS grants, sum(amount) AS added
    FROM latest_amounts
    WHERE data_type = 'UNLOCKED' AND data_subtype IN ('TURRET_ATTACK', 'GUN_SPEED')
        AND value IS NOT NULL
    GROUP BY ALL
)
