"""Jobs that analyze stock levels in each game's latest import."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.operators import stock
from cogledger.plans.inputs import read_latest_facts


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and peak balance per force and name."""
    return stock.current_stock(read_latest_facts(spark, data_dir))


def stock_deficit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a force's cumulative consumption exceeded its production."""
    return stock.find_deficit_periods(read_latest_facts(spark, data_dir))


def stock_at_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force's item stock levels as of each research completion."""
    return stock.stock_at_research(read_latest_facts(spark, data_dir))


def stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each item and fluid stock, and forecast depletion if it is falling."""
    return stock.stock_trend(read_latest_facts(spark, data_dir))
