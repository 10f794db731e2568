"""Reports on each force's production, consumption, kill and build totals and rates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogledger import settings
from cogledger.functions.clock import game_hour
from cogledger.functions.kinds import has_value, is_fact_type
from cogledger.functions.numbers import number
from cogledger.model import (
    COUNTER_KEY,
    COUNTER_TYPES,
    FORCE_KEY,
    MATERIAL_TYPES,
    SIDES,
    STOCK_KEY,
    TICKS_PER_MINUTE,
)
from cogledger.operators import counters
from cogledger.operators.ordered import (
    exact_percentiles,
    previous,
    find_runs,
    add_running_aggregates,
)
from cogledger.operators.sizing import lookup, checkpoint_rows, split_by_size

_HOURS_PER_BLOCK = 10_000

# Scale factor and standard threshold for the Iglewicz-Hoaglin modified z-score.
_SCORE_SCALE = 0.6745
_SCORE_THRESHOLD = 3.5
# A counter with fewer rates, or a smaller median absolute deviation, has no reliable baseline.
_MIN_RATES = 8
_MIN_SPREAD = 0.001

# Maps each scoreboard metric to the (type, subtype) of the counters that it sums.
_SCOREBOARD_METRICS = {
    "items_made": ("SOLID", "INPUT"),
    "fluids_made": ("FLUID", "INPUT"),
    "kills": ("KILLS", "INPUT"),
    "built": ("BUILD", "INPUT"),
    "launched": ("LAUNCHED", None),
}


def hourly_production(latest_df: DataFrame) -> DataFrame:
    """Aggregate item and fluid counters to one row per game hour that has a reading."""
    hourly_df = (
        counters.readings(latest_df, MATERIAL_TYPES)
        .groupBy(*COUNTER_KEY, game_hour("ig_tick").alias("game_hour"))
        .agg(
            F.count("*").alias("readings"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            F.max_by("amount", "ig_tick").alias("closing"),
        )
    )
    hourly_df = add_running_aggregates(
        hourly_df,
        COUNTER_KEY,
        ["game_hour"],
        (_HOURS_PER_BLOCK,),
        opening=previous("closing"),
    )
    return hourly_df.withColumn("gain", F.col("closing") - F.col("opening")).drop(
        "opening"
    )


def rank_top_produced(latest_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each force's most produced items and fluids, with their share of the total for that type."""
    group_keys = [*FORCE_KEY, "data_type"]
    produced_df = counters.final_readings(latest_df, MATERIAL_TYPES, "INPUT").filter(
        F.col("amount") > 0
    )
    # Compute ranks and totals separately so that Spark can drop low ranks before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("amount"), "data_name")
    ranked_df = produced_df.withColumn("place", F.row_number().over(rank_window))
    totals_df = produced_df.groupBy(*group_keys).agg(F.sum("amount").alias("total"))
    return (
        ranked_df.filter(F.col("place") <= top_n)
        .join(totals_df, group_keys)
        .select(
            *group_keys,
            "place",
            "data_name",
            F.col("amount").alias("produced"),
            (F.col("amount") / F.col("total")).alias("share"),
        )
    )


def stalls(latest_df: DataFrame) -> DataFrame:
    """Find the intervals in which a production counter stayed constant at a positive value."""
    readings_df = counters.readings(latest_df, MATERIAL_TYPES, "INPUT")
    is_stalled = (F.col("length") >= 2) & (F.col("state") > 0)
    return find_runs(
        readings_df, STOCK_KEY, state=F.col("amount"), value="amount", wanted=is_stalled
    ).select(
        *STOCK_KEY,
        "start_tick",
        "end_tick",
        F.col("length").alias("readings"),
        F.col("state").alias("amount"),
        "next_tick",
    )


def detect_rate_anomalies(latest_df: DataFrame) -> DataFrame:
    """Find outliers in each counter's production rates using the median absolute deviation (MAD)."""
    production_df = latest_df.filter(is_fact_type(MATERIAL_TYPES, "INPUT"))
    small_df, large_df = split_by_size(production_df, STOCK_KEY, settings.GROUP_ROWS)
    outliers_df = _find_outliers(small_df, _with_median_in_memory)
    return (
        outliers_df
        if large_df is None
        else outliers_df.unionByName(_find_outliers(large_df, _with_median_by_rank))
    )


def rollup_counters(latest_df: DataFrame) -> DataFrame:
    """Sum the final counter readings of each type by force, by game, by name and overall."""
    grouping_sets = [
        ["data_type", "game_name", "force"],
        ["data_type", "game_name"],
        ["data_type", "data_name"],
        ["data_type"],
    ]
    final_readings_df = counters.final_readings(latest_df, COUNTER_TYPES)
    totals_df = final_readings_df.groupingSets(
        grouping_sets, "data_type", *FORCE_KEY, "data_name"
    ).agg(
        F.count("*").alias("counters"),
        *(
            _sum_if(F.col("data_subtype") == side).alias(f"total_{side.lower()}")
            for side in SIDES
        ),
    )
    grain = (
        F.when(F.isnotnull("force"), "force")
        .when(F.isnotnull("game_name"), "game")
        .when(F.isnotnull("data_name"), "name")
        .otherwise("all")
    )
    return totals_df.select(grain.alias("grain"), "*")


def build_scoreboard(latest_df: DataFrame) -> DataFrame:
    """Summarize each force's time played, researches, and final production, kills and launches."""
    is_completion = has_value("RESEARCH", "COMPLETED")
    metric_name = F.coalesce(
        *(
            F.when(has_value(*fact_type), name)
            for name, fact_type in _SCOREBOARD_METRICS.items()
        )
    )
    metrics_df = latest_df.select(
        *FORCE_KEY,
        "ig_tick",
        F.when(is_completion, "researches").otherwise(metric_name).alias("score"),
        F.when(is_completion, F.col("value"))
        .when(metric_name.isNotNull(), F.col("data_name"))
        .alias("name"),
        F.when(metric_name.isNotNull(), number("value")).alias("amount"),
    )
    per_name_df = metrics_df.groupBy(*FORCE_KEY, "score", "name").agg(
        F.min("ig_tick").alias("first_tick"),
        F.max("ig_tick").alias("last_tick"),
        counters.final_amount().alias("amount"),
    )
    return per_name_df.groupBy(*FORCE_KEY).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.count_if(F.col("score") == "researches").alias("researches"),
        *(_sum_if(F.col("score") == name).alias(name) for name in _SCOREBOARD_METRICS),
    )


def kills_by_evolution(latest_df: DataFrame) -> DataFrame:
    """Compute the kill rate per target across all games, bucketed by enemy evolution in steps of 0.1.

    Band -1 holds the kills made before a game's first evolution reading.
    """
    tick_key = ["game_name", "ig_tick"]
    # Evolution is a game-level value, so forward-fill it over the game's distinct ticks before
    # joining it to the intervals of every force.
    ticks_df = (
        latest_df.filter(has_value("KILLS", "INPUT") | has_value("EVOLUTION"))
        .groupBy(*tick_key)
        .agg(F.max(F.when(is_fact_type("EVOLUTION"), number("value"))).alias("logged"))
    )
    ticks_df = add_running_aggregates(
        ticks_df, ["game_name"], ["ig_tick"], earlier=previous("logged")
    )
    evolution = F.coalesce("logged", "earlier")
    bucket = F.floor(F.least(F.greatest(evolution * 10, F.lit(0.0)), F.lit(9.0)))
    band = F.when(evolution.isNull(), -1).otherwise(bucket).cast("int")
    bands_df = ticks_df.select(*tick_key, band.alias("band"))

    intervals_df = counters.rates(latest_df, "KILLS", "INPUT").join(bands_df, tick_key)
    elapsed_ticks = (F.col("ig_tick") - F.col("prev_tick")).cast("double")
    totals_df = intervals_df.groupBy("data_name", "band").agg(
        F.count("*").alias("intervals"),
        F.sum("gain").alias("kills"),
        (F.sum(elapsed_ticks) / TICKS_PER_MINUTE).alias("minutes"),
    )
    return totals_df.withColumn("kills_per_minute", F.col("kills") / F.col("minutes"))


def _sum_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("amount")).otherwise(0.0))


def _find_outliers(
    production_df: DataFrame, with_median: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    rates_df = counters.rates(production_df, MATERIAL_TYPES).select(
        *STOCK_KEY, "ig_tick", "per_minute"
    )
    deviations_df = with_median(rates_df, "per_minute").withColumnRenamed(
        "median", "median_rate"
    )
    deviation = F.col("per_minute") - F.col("median_rate")
    deviations_df = deviations_df.filter(F.col("rates") >= _MIN_RATES).withColumn(
        "distance", F.abs(deviation)
    )
    median_abs_deviation = F.when(F.col("median") >= _MIN_SPREAD, F.col("median"))
    return (
        with_median(deviations_df.drop("rates"), "distance")
        .withColumn("score", _SCORE_SCALE * deviation / median_abs_deviation)
        .filter(F.abs("score") > _SCORE_THRESHOLD)
        .select(*STOCK_KEY, "ig_tick", "per_minute", "median_rate", "score")
    )


def _with_median_in_memory(rates: DataFrame, column: str) -> DataFrame:
    """Add each counter's ``median`` of the column and its row count (``rates``) using a window."""
    counter_window = Window.partitionBy(*STOCK_KEY)
    return rates.withColumns(
        {
            "median": F.median(column).over(counter_window),
            "rates": F.count("*").over(counter_window),
        }
    )


def _with_median_by_rank(rates: DataFrame, column: str) -> DataFrame:
    """Add ``median`` and ``rates`` by ranking, for counters with too many rows for a single task."""
    rates = checkpoint_rows(rates)
    counts_df = rates.groupBy(*STOCK_KEY).agg(F.count("*").alias("rates"))
    medians_df = exact_percentiles(rates, STOCK_KEY, column, {"median": 0.5}).join(
        counts_df, list(STOCK_KEY)
    )
    return lookup(rates, medians_df, STOCK_KEY, spread_by=["ig_tick"])
