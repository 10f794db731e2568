"""Jobs that analyze the counters in each game's latest import."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.model import COUNTER_TYPES
from cogledger.operators import analysis, counters, production
from cogledger.plans.inputs import read_latest_facts
from cogledger.session import new_scratch_path
from cogledger.sources.store import save


def production_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to deltas and rates per game minute."""
    return counters.rates(read_latest_facts(spark, data_dir), COUNTER_TYPES)


def hourly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample item and fluid counters to one row per game hour."""
    return production.hourly_production(read_latest_facts(spark, data_dir))


def top_produced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each force's top five items and top five fluids by total production."""
    return production.rank_top_produced(read_latest_facts(spark, data_dir))


def production_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which production of an item or fluid stalled."""
    return production.stalls(read_latest_facts(spark, data_dir))


def production_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag production rates that are outliers for their counter."""
    return production.detect_rate_anomalies(read_latest_facts(spark, data_dir))


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the final counter values by force, by game, by name and overall."""
    return production.rollup_counters(read_latest_facts(spark, data_dir))


def force_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per force."""
    return production.build_scoreboard(read_latest_facts(spark, data_dir))


def kills_by_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kill rate for each target by enemy evolution level."""
    return production.kills_by_evolution(read_latest_facts(spark, data_dir))


def store_analyzed_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write derived metrics to the analysis table and read it back."""
    metrics = analysis.build_analyzed_data(read_latest_facts(spark, data_dir))
    return save(metrics, new_scratch_path(spark, "analyzed"))
