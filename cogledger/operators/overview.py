"""Views of each game's latest import."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.functions.kinds import is_fact_type
from cogledger.model import FACT_COLUMNS, FORCE_KEY, IMPORT_KEY
from cogledger.operators.sizing import SizedCheckpoint, lookup

# Maps each listing view to the (type, subtype) it filters on. None matches any subtype.
LISTING_FILTERS = {
    "completed_researches": ("RESEARCH", "COMPLETED"),
    "researches_prerequisites": ("RESEARCH", "PREREQUISITE"),
    "unlocked_items": ("UNLOCKED", "SOLID"),
    "unlocked_fluids": ("UNLOCKED", "FLUID"),
    "unlocked_recipes": ("UNLOCKED", "RECIPE"),
    "unlocked_gifts": ("UNLOCKED", "GIVEN_ITEM"),
    "unlocked_turret_attack": ("UNLOCKED", "TURRET_ATTACK"),
    "unlocked_gun_speed": ("UNLOCKED", "GUN_SPEED"),
    "unlocked_others": ("UNLOCKED", "OTHERS"),
    "unlocked_all": ("UNLOCKED", None),
}


def last_update(facts_df: DataFrame) -> DataFrame:
    """Return the date of each game's latest import."""
    return (
        facts_df.groupBy("game_name")
        .agg(F.max("date").alias("date"))
        .select("date", "game_name")
    )


def filter_by_imports(
    facts_df: DataFrame, imports: DataFrame | SizedCheckpoint
) -> DataFrame:
    """Return the facts that match the given ``(game_name, date)`` pairs."""
    matched_df = lookup(
        facts_df, imports, IMPORT_KEY, "left_semi", spread_by=["force", "ig_tick"]
    )
    return matched_df.select(*FACT_COLUMNS)


def last_data(facts_df: DataFrame) -> DataFrame:
    """Return all facts from each game's latest import.

    The dates are computed once, from two columns. Filters and projections on the result are still
    pushed down to the fact table scan, so one call can feed any number of reports.
    """
    return filter_by_imports(facts_df, last_update(facts_df))


def forces(latest_df: DataFrame) -> DataFrame:
    """Return each force with the in-game time at which it first appears."""
    ticks_df = latest_df.select(*FORCE_KEY, "ig_tick", "ig_date").distinct()
    first_seen_df = ticks_df.groupBy(*FORCE_KEY).agg(
        F.min(F.struct("ig_tick", "ig_date")).alias("first")
    )
    return first_seen_df.select("game_name", "first.*", "force")


def select_listing(latest_df: DataFrame, name: str) -> DataFrame:
    """Return the facts for one ``LISTING_FILTERS`` entry, including duplicates and null values."""
    filtered_df = latest_df.filter(is_fact_type(*LISTING_FILTERS[name]))
    return filtered_df.select(*FORCE_KEY, "ig_tick", "ig_date", "data_name", "value")
