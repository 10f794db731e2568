"""Telemetry data model: line markers, game time constants, the fact schema and common keys."""

# Line format markers: maps each data type to its allowed subtypes.
TAXONOMY = {
    "SOLID": ("INPUT", "OUTPUT"),
    "FLUID": ("INPUT", "OUTPUT"),
    "KILLS": ("INPUT", "OUTPUT"),
    "BUILD": ("INPUT", "OUTPUT"),
    "LAUNCHED": (),
    "ROCKETS": (),
    "EVOLUTION": (),
    "RESEARCH": ("COMPLETED", "PREREQUISITE"),
    "UNLOCKED": (
        "RECIPE",
        "SOLID",
        "FLUID",
        "GIVEN_ITEM",
        "TURRET_ATTACK",
        "GUN_SPEED",
        "OTHERS",
    ),
}

# Legacy line format markers, each mapped to a (type, subtype) pair.
ALIASES = {
    "RESEARCHED": ("RESEARCH", "COMPLETED"),
    "unlocked-items": ("UNLOCKED", "SOLID"),
    "unlocked-fluids": ("UNLOCKED", "FLUID"),
    "prerequisites-researches": ("RESEARCH", "PREREQUISITE"),
}

# Placeholder stored for tech-file data that has no subtype.
MISSING_SUBTYPE = "None"

SIDES = ("INPUT", "OUTPUT")
COUNTER_TYPES = tuple(name for name, subtypes in TAXONOMY.items() if subtypes == SIDES)
SCALAR_TYPES = tuple(name for name, subtypes in TAXONOMY.items() if not subtypes)
MATERIAL_TYPES = ("SOLID", "FLUID")

TICKS_PER_SECOND = 60
TICKS_PER_MINUTE = 60 * TICKS_PER_SECOND
TICKS_PER_HOUR = 60 * TICKS_PER_MINUTE
TICKS_PER_DAY = 24 * TICKS_PER_HOUR

FACT_SCHEMA = (
    "date timestamp_ntz, game_name string, force string, ig_date string, ig_tick bigint, "
    "data_type string, data_subtype string, data_name string, value string"
)
FACT_COLUMNS = tuple(field.split()[0] for field in FACT_SCHEMA.split(","))

# Key columns for an import, a force, a stock (INPUT and OUTPUT) and a counter (one of the two).
IMPORT_KEY = ("game_name", "date")
FORCE_KEY = ("game_name", "force")
STOCK_KEY = (*FORCE_KEY, "data_type", "data_name")
COUNTER_KEY = (*FORCE_KEY, "data_type", "data_subtype", "data_name")
