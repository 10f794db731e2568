"""Jobs that return a single view of the fact table or register the views for Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.loading.imports import append_imports
from cogledger.operators import catalog, overview
from cogledger.operators.balances import compute_balance
from cogledger.operators.sizing import checkpoint_rows
from cogledger.plans.inputs import (
    read_latest_facts,
    create_store_with_history,
    read_stored_facts,
    read_pending_lines,
)


def last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest import timestamp for each game."""
    return overview.last_update(read_stored_facts(spark, data_dir))


def last_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts from each game's latest import."""
    return read_latest_facts(spark, data_dir)


def forces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forces in each game's latest import, with the game time of their first fact."""
    return overview.forces(read_latest_facts(spark, data_dir))


def completed_researches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List research completion events; ``value`` is the research name."""
    return overview.select_listing(
        read_latest_facts(spark, data_dir), "completed_researches"
    )


def researches_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List direct prerequisites; research ``data_name`` requires ``value``."""
    return overview.select_listing(
        read_latest_facts(spark, data_dir), "researches_prerequisites"
    )


def unlocked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that each research unlocks, whether or not it has been completed."""
    return overview.select_listing(read_latest_facts(spark, data_dir), "unlocked_items")


def unlocked_fluids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fluids that each research unlocks, whether or not it has been completed."""
    return overview.select_listing(
        read_latest_facts(spark, data_dir), "unlocked_fluids"
    )


def unlocked_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recipes that forces have unlocked."""
    return overview.select_listing(
        read_latest_facts(spark, data_dir), "unlocked_recipes"
    )


def unlocked_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items granted to forces; ``value`` is the quantity."""
    return overview.select_listing(read_latest_facts(spark, data_dir), "unlocked_gifts")


def unlocked_turret_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the turret-attack bonuses that forces have unlocked."""
    return overview.select_listing(
        read_latest_facts(spark, data_dir), "unlocked_turret_attack"
    )


def unlocked_gun_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gun-speed bonuses that forces have unlocked."""
    return overview.select_listing(
        read_latest_facts(spark, data_dir), "unlocked_gun_speed"
    )


def unlocked_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unlocks that the game itself marks as OTHERS."""
    return overview.select_listing(
        read_latest_facts(spark, data_dir), "unlocked_others"
    )


def unlocked_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all unlocks, including those with unrecognized subtypes."""
    return overview.select_listing(read_latest_facts(spark, data_dir), "unlocked_all")


def solid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item production, consumption and net balance per import and logged game time."""
    return compute_balance(read_stored_facts(spark, data_dir), "SOLID")


def fluid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fluid production, consumption and net balance per import and logged game time."""
    return compute_balance(read_stored_facts(spark, data_dir), "FLUID")


def kills_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kills, losses and net kills per import and logged game time."""
    return compute_balance(read_stored_facts(spark, data_dir), "KILLS")


def build_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placed, removed and net building counts per import and logged game time."""
    return compute_balance(read_stored_facts(spark, data_dir), "BUILD")


def stat_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four balance views for Spark SQL and return their names."""
    return catalog.register_balance_views(read_stored_facts(spark, data_dir))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all views for Spark SQL and return row counts per view and game."""
    catalog.register_views(read_stored_facts(spark, data_dir))
    return catalog.count_view_rows(spark)


def views_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a store's views once and return their row counts before and after a load."""
    store = create_store_with_history(spark, data_dir)
    catalog.register_store_views(store)

    def snapshot_row_counts(stage: str) -> DataFrame:
        latest_dates = spark.table("last_update").withColumnRenamed(
            "date", "latest_date"
        )
        row_counts = catalog.count_view_rows(spark).join(latest_dates, "game_name")
        return checkpoint_rows(row_counts.select(F.lit(stage).alias("stage"), "*"))

    counts_before = snapshot_row_counts("before")
    append_imports(store, *read_pending_lines(spark, data_dir))
    return counts_before.union(snapshot_row_counts("after"))
