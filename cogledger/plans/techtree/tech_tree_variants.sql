-- uses: tree_elements, last_update
SELECT game_name, len(tree) AS edges, min(game_name) OVER (PARTITION BY tree) AS variant,
    count(*) OVER (PARTITION BY tree) AS games
FROM (
    SELECT game_name, list_sort(list([data_subtype, research, target])) AS tree
    FROM tree_elements
    JOIN last_update USING (game_name, date)
    GROUP BY game_name
)
