"""Cross-game summaries whose memory usage does not grow with the number of games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.functions.clock import game_hour
from cogledger.model import COUNTER_KEY, FORCE_KEY, MATERIAL_TYPES
from cogledger.operators.counters import stocks

_DISTINCT_COUNT_KEYS = {
    "games": ("game_name",),
    "forces": FORCE_KEY,
    "series": COUNTER_KEY,
}

# 2**14 HyperLogLog buckets: 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# Limits the relative rank error of the quantiles to 0.1%.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Compute the fact count and HLL sketches of games, forces and series for each import day."""
    series_counts = facts.groupBy(F.to_date("date").alias("day"), *COUNTER_KEY).count()
    return series_counts.groupBy("day").agg(
        F.sum("count").alias("facts"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_BITS).alias(name)
            for name, key in _DISTINCT_COUNT_KEYS.items()
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, per month and overall by merging daily sketches.

    The input may have multiple rows per day, for example one per load.
    """
    periods = F.create_map(
        *(F.lit("day"), F.date_format("day", "yyyy-MM-dd")),
        *(F.lit("month"), F.date_format("day", "yyyy-MM")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("facts").alias("facts"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_KEYS
            ),
        )
    )


def estimate_stock_quantiles(latest: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 stock for each item and fluid per game hour, across all games."""
    group_columns = ["data_type", "data_name", "game_hour"]
    quantiles = F.percentile_approx(
        "stock", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        stocks(latest, MATERIAL_TYPES)
        .withColumn("game_hour", game_hour("ig_tick"))
        .groupBy(*group_columns)
        .agg(F.count("*").alias("points"), quantiles.alias("at"))
        .select(
            *group_columns,
            "points",
            *(F.col("at")[i].alias(q) for i, q in enumerate(_QUANTILES)),
        )
    )


def find_frequent_names(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the (type, name) pairs that each account for at least ``min_share`` of the fact table.

    The counts are exact: names have low cardinality, so each task's partial aggregate is about as
    small as a sketch would be.
    """
    counts = facts.groupBy("data_type", "data_name").agg(F.count("*").alias("facts"))
    counts_with_total = counts.withColumn(
        "total_facts", facts.agg(F.count("*")).scalar()
    )
    return counts_with_total.filter(F.col("facts") / F.col("total_facts") >= min_share)
