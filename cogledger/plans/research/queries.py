"""Jobs that analyze research progress in each game's latest import."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.operators import research
from cogledger.plans.inputs import read_latest_facts


def research_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force's researches in completion order, with their durations."""
    return research.build_timeline(read_latest_facts(spark, data_dir))


def research_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion counts and completion time percentiles for each research."""
    return research.compute_completion_percentiles(read_latest_facts(spark, data_dir))


def available_researches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what each force could research next."""
    latest_facts = read_latest_facts(spark, data_dir)
    return research.find_available_researches(
        research.get_first_completions(latest_facts),
        research.prerequisites(latest_facts),
    )


def research_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed researches with a prerequisite that was completed later or never."""
    return research.find_order_violations(read_latest_facts(spark, data_dir))


def earned_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items and fluids unlocked by each force's completed researches."""
    return research.earned_unlocks(read_latest_facts(spark, data_dir))


def unlock_to_production_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between a force unlocking a product and first producing it."""
    return research.unlock_to_production_lag(read_latest_facts(spark, data_dir))


def combat_bonus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of each force's turret-attack and gun-speed bonuses over game time."""
    return research.combat_bonus_totals(read_latest_facts(spark, data_dir))


def research_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forces' opening sequences of up to five researches."""
    return research.summarize_openings(read_latest_facts(spark, data_dir))
