"""Jobs that compute approximate aggregates across all games."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.operators import estimates
from cogledger.plans.inputs import read_latest_facts, read_stored_facts
from cogledger.session import new_scratch_path
from cogledger.sources.store import save


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct games, forces and series per period."""
    sketches = estimates.build_daily_sketches(read_stored_facts(spark, data_dir))
    return estimates.estimate_distinct_counts(
        save(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stock quantiles for each item and fluid per game hour."""
    return estimates.estimate_stock_quantiles(read_latest_facts(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that each account for at least 0.5% of the fact table."""
    return estimates.find_frequent_names(read_stored_facts(spark, data_dir))
