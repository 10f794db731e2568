"""Reports on each force's stock levels over game time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.model import (
    COUNTER_TYPES,
    FORCE_KEY,
    MATERIAL_TYPES,
    STOCK_KEY,
    TICKS_PER_HOUR,
)
from cogledger.operators.counters import stocks
from cogledger.operators.ordered import as_of_join, find_runs
from cogledger.operators.research import get_first_completions
from cogledger.operators.sizing import lookup

# Stock that falls by less than this per hour is treated as flat rather than depleting.
_FLAT_SLOPE_THRESHOLD = 0.001


def current_stock(latest_facts: DataFrame) -> DataFrame:
    """Return the latest balance per stock key, with its peak stock and the first tick at that peak."""
    latest_balance = F.max(
        F.struct("ig_tick", "input_amount", "output_amount", "stock")
    )
    peak = F.min(F.struct((-F.col("stock")).alias("depth"), "ig_tick", "stock"))
    grouped = stocks(latest_facts, COUNTER_TYPES).groupBy(*STOCK_KEY)
    return grouped.agg(latest_balance.alias("newest"), peak.alias("peak")).select(
        *STOCK_KEY,
        "newest.*",
        F.col("peak.stock").alias("peak_stock"),
        F.col("peak.ig_tick").alias("peak_tick"),
    )


def find_deficit_periods(latest_facts: DataFrame) -> DataFrame:
    """Return the periods in which cumulative consumption of an item or fluid exceeded production."""
    series = stocks(latest_facts, MATERIAL_TYPES)
    deficit_runs = find_runs(
        series,
        STOCK_KEY,
        state=F.col("stock") < 0,
        value="stock",
        wanted=F.col("state"),
    )
    return deficit_runs.select(
        *STOCK_KEY,
        "start_tick",
        "end_tick",
        F.col("length").alias("points"),
        F.col("lowest").alias("lowest_stock"),
        F.col("next_tick").alias("recovered_tick"),
    )


def stock_at_research(latest_facts: DataFrame) -> DataFrame:
    """Return each force's last known stock per item as of each research completion."""
    item_key = [*FORCE_KEY, "data_name"]
    series = stocks(latest_facts, "SOLID").select(
        *item_key, "ig_tick", F.col("ig_tick").alias("stock_tick"), "stock"
    )
    items = series.groupBy(*item_key).agg(F.min("ig_tick").alias("first_tick"))
    # Each probe yields one output row, which avoids joining completions to the full time series.
    probes = lookup(
        items, get_first_completions(latest_facts), FORCE_KEY, spread_by=["data_name"]
    )
    probes = probes.filter(F.col("first_tick") <= F.col("ig_tick")).drop("first_tick")
    return as_of_join(probes, series, item_key).select(
        *FORCE_KEY,
        "research",
        "data_name",
        F.col("ig_tick").alias("research_tick"),
        "stock_tick",
        "stock",
    )


def stock_trend(latest_facts: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each item and fluid stock, and estimate hours to depletion if falling."""
    grouped = stocks(latest_facts, MATERIAL_TYPES).groupBy(*STOCK_KEY)
    trends = grouped.agg(
        F.count("*").alias("points"),
        F.regr_slope("stock", F.col("ig_tick") / TICKS_PER_HOUR).alias(
            "slope_per_hour"
        ),
        F.max_by("stock", "ig_tick").alias("last_stock"),
    )
    slope = F.col("slope_per_hour")
    last_stock = F.col("last_stock")
    hours_left = F.when(
        (last_stock > 0) & (slope < -_FLAT_SLOPE_THRESHOLD), last_stock / -slope
    )
    return trends.filter(F.col("points") >= 2).withColumn("hours_left", hours_left)
