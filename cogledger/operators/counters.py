"""Deduplicated numeric time series built from the fact table's cumulative counters.

A reloaded save or a duplicate import logs the same tick more than once. A *reading* is the maximum
value logged for a counter at a tick, so reports built on these series are unaffected by duplicates.
Null values are dropped. Series are shuffled once, by game day, to match the partitioning that
``ordered`` uses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.functions.kinds import Names, all_not_null, has_value
from cogledger.functions.numbers import number, floor_div
from cogledger.model import (
    COUNTER_KEY,
    SIDES,
    STOCK_KEY,
    TICKS_PER_DAY,
    TICKS_PER_MINUTE,
)
from cogledger.operators.ordered import with_previous_row
from cogledger.operators.sizing import repartition_by_size


def select_amounts(
    facts: DataFrame, types: Names, subtypes: Names | None = None
) -> DataFrame:
    """Select facts of the given types and subtypes that have a value, parsed as ``amount``."""
    # Apply the null filters that joins would infer, so all consumers of a series reuse its shuffle.
    is_valid = has_value(types, subtypes) & all_not_null([*COUNTER_KEY, "ig_tick"])
    return facts.filter(is_valid).withColumn("amount", number("value"))


def readings(latest: DataFrame, types: Names, subtypes: Names = SIDES) -> DataFrame:
    """Return the maximum ``amount`` per counter and tick."""
    return _aggregate_by_tick(
        select_amounts(latest, types, subtypes),
        COUNTER_KEY,
        F.max("amount").alias("amount"),
    )


def final_amount() -> Column:
    """Return an aggregate expression for the maximum ``amount`` at the group's latest tick."""
    return F.max(F.struct("ig_tick", "amount"))["amount"]


def final_readings(
    latest: DataFrame, types: Names, subtypes: Names = SIDES
) -> DataFrame:
    """Return the latest ``amount`` for each counter."""
    return (
        select_amounts(latest, types, subtypes)
        .groupBy(*COUNTER_KEY)
        .agg(final_amount().alias("amount"))
    )


def rates(latest: DataFrame, types: Names, subtypes: Names = SIDES) -> DataFrame:
    """Compute the delta and per-minute rate between consecutive readings of each counter."""
    delta = F.col("amount") - F.col("prev_amount")
    rate = delta * TICKS_PER_MINUTE / (F.col("ig_tick") - F.col("prev_tick"))
    return with_previous_row(
        readings(latest, types, subtypes), COUNTER_KEY, "amount"
    ).select(
        *COUNTER_KEY,
        "ig_tick",
        "prev_tick",
        delta.alias("gain"),
        rate.alias("per_minute")
    )


def stocks(latest: DataFrame, types: Names) -> DataFrame:
    """Compute INPUT minus OUTPUT for each ``data_name`` at every tick that has both readings."""
    max_input, max_output = (
        F.max(F.when(F.col("data_subtype") == side, F.col("amount"))) for side in SIDES
    )
    aggregates = max_input.alias("input_amount"), max_output.alias("output_amount")
    pivoted = _aggregate_by_tick(
        select_amounts(latest, types, SIDES), STOCK_KEY, *aggregates
    )
    stock = F.col("input_amount") - F.col("output_amount")
    return pivoted.withColumn("stock", stock).filter(F.col("stock").isNotNull())


def _aggregate_by_tick(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    day = floor_div("ig_tick", TICKS_PER_DAY)
    partitioned = repartition_by_size(
        df.select(*COUNTER_KEY, "ig_tick", "amount"), *STOCK_KEY, day
    ).withColumn("_day", day)
    return partitioned.groupBy(*keys, "ig_tick", "_day").agg(*aggregates).drop("_day")
