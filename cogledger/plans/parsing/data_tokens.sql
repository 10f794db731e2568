-- The data tokens of accepted lines, with the type and subtype in effect.
-- uses: checked_lines, taxonomy
WITH aliases(word, alias_type, alias_subtype) AS (VALUES
    ('RESEARCHED', 'RESEARCH', 'COMPLETED'),
    ('unlocked-items', 'UNLOCKED', 'SOLID'),
    ('unlocked-fluids', 'UNLOCKED', 'FLUID'),
    ('prerequisites-researches', 'RESEARCH', 'PREREQUISITE')
), all_fields AS (
    SELECT * EXCLUDE (fields, reason),
        unnest(fields) AS token, (generate_subscripts(fields, 1) - 1)::INTEGER AS field_no
    FROM checked_lines
    WHERE reason IS NULL
), typed AS (
    SELECT all_fields.*, alias_subtype, coalesce(alias_type, type_name) AS new_type,
        last_value(coalesce(alias_type, type_name) IGNORE NULLS)
            OVER (PARTITION BY load_id, source, line_pos ORDER BY field_no) AS data_type
    FROM all_fields
    LEFT JOIN aliases ON token = word
    LEFT JOIN taxonomy ON token = type_name
    WHERE token <> '' AND field_no >= if(source = 'log', 3, 1)
), marked AS (
    SELECT typed.*,
        CASE
            WHEN new_type IS NOT NULL THEN alias_subtype
            WHEN list_contains(subtypes, token) THEN token
        END AS new_subtype
    FROM typed
    LEFT JOIN taxonomy ON data_type = type_name
)
SELECT * EXCLUDE (alias_subtype, new_type, new_subtype),
    last_value(new_subtype IGNORE NULLS)
        OVER (PARTITION BY load_id, source, line_pos ORDER BY field_no) AS data_subtype
FROM marked
QUALIFY new_type IS NULL AND new_subtype IS NULL
