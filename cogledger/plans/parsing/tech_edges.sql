-- uses: data_tokens
SELECT game_name, date, data_type, coalesce(data_subtype, 'None') AS data_subtype,
    research, token AS target
FROM data_tokens
WHERE source = 'tech' AND data_type IS NOT NULL
