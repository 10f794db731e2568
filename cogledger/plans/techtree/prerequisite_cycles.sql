-- uses: prerequisite_closure
SELECT there.game_name, there.research, min(there.prerequisite) AS cycle_id, count(*) AS cycle_size
FROM prerequisite_closure there
JOIN prerequisite_closure back ON back.game_name = there.game_name
    AND back.research = there.prerequisite AND back.prerequisite = there.research
GROUP BY ALL
