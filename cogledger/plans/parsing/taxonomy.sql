-- Every type of the line format with the subtypes that it allows.
SELECT * FROM (VALUES
    ('SOLID', ['INPUT', 'OUTPUT']),
    ('FLUID', ['INPUT', 'OUTPUT']),
    ('KILLS', ['INPUT', 'OUTPUT']),
    ('BUILD', ['INPUT', 'OUTPUT']),
    ('LAUNCHED', []),
    ('ROCKETS', []),
    ('EVOLUTION', []),
    ('RESEARCH', ['COMPLETED', 'PREREQUISITE']),
    ('UNLOCKED', ['RECIPE', 'SOLID', 'FLUID', 'GIVEN_ITEM', 'TURRET_ATTACK', 'GUN_SPEED', 'OTHERS'])
) AS markers(type_name, subtypes)
