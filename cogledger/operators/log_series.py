"""Reports computed from the raw history logs, because the fact table lacks the data they need."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.functions.kinds import is_fact_type
from cogledger.functions.numbers import number
from cogledger.model import FORCE_KEY, IMPORT_KEY, SCALAR_TYPES
from cogledger.operators import parsing
from cogledger.operators.ordered import (
    POSITION_BLOCK_WIDTHS,
    min_after,
    previous,
    add_running_aggregates,
    sum_before,
)
from cogledger.operators.sizing import lookup, checkpoint_rows


def scalar_series(log_lines: DataFrame) -> DataFrame:
    """Aggregate rocket, launch and evolution values per tick.

    These types have no subtypes, so the loader keeps their values only when a subtype carries over
    from an earlier marker on the same line. ``dropped`` counts the values that never reach the fact
    table.
    """
    tokens = _extract_scalar_tokens(log_lines, *SCALAR_TYPES)
    return tokens.groupBy(
        *IMPORT_KEY, "force", "data_type", "data_name", "ig_tick"
    ).agg(
        F.max("amount").alias("amount"),
        F.count("*").alias("tokens"),
        F.count_if(F.isnull("data_subtype")).alias("dropped"),
    )


def first_rocket_ranking(log_lines: DataFrame) -> DataFrame:
    """Rank forces by the tick of their first rocket, overall and per game; ties share a rank."""
    rockets = _extract_scalar_tokens(log_lines, "ROCKETS").filter(F.col("amount") >= 1)
    first_rockets = rockets.groupBy(*FORCE_KEY).agg(
        F.min("ig_tick").alias("first_tick")
    )
    # Emit each force once per ranking scope, so one pass over per-tick counts computes both ranks.
    ranking_scopes = F.array(
        F.struct(F.lit(True).alias("overall"), F.lit("").alias("race")),
        F.struct(F.lit(False).alias("overall"), F.col("game_name").alias("race")),
    )
    scoped_forces = checkpoint_rows(first_rockets).select("*", F.inline(ranking_scopes))
    rank_key = ["overall", "race", "first_tick"]
    tick_counts = scoped_forces.groupBy(*rank_key).count()
    cumulative_counts = add_running_aggregates(
        tick_counts, ["overall", "race"], ["first_tick"], ahead=sum_before("count")
    )
    rank = F.col("ahead") + 1
    return (
        lookup(scoped_forces, cumulative_counts, rank_key, spread_by=FORCE_KEY)
        .groupBy(*FORCE_KEY, "first_tick")
        .agg(
            F.max(F.when(F.col("overall"), rank)).alias("place"),
            F.max(F.when(~F.col("overall"), rank)).alias("place_in_game"),
        )
    )


def surviving_timeline(log_lines: DataFrame) -> DataFrame:
    """Flag where a reloaded save rewound the game clock, and which log lines it rolled back.

    A line is a ``rewind`` if its tick is lower than the previous line's. Each rewind starts a new
    ``branch`` and marks all earlier lines at or after its tick as ``abandoned``.
    """
    lines = checkpoint_rows(
        parsing.parse_log_records(log_lines).select(*IMPORT_KEY, "line_pos", "ig_tick")
    )
    lines = add_running_aggregates(
        lines,
        IMPORT_KEY,
        ["line_pos"],
        POSITION_BLOCK_WIDTHS,
        prev_tick=previous("ig_tick"),
    )
    is_rewind = F.coalesce(F.col("ig_tick") < F.col("prev_tick"), F.lit(False))
    lines = add_running_aggregates(
        checkpoint_rows(lines.withColumn("rewind", is_rewind).drop("prev_tick")),
        IMPORT_KEY,
        ["line_pos"],
        POSITION_BLOCK_WIDTHS,
        rewinds=sum_before(F.col("rewind").cast("long")),
        resumed_at=min_after(F.when(F.col("rewind"), F.col("ig_tick"))),
    )
    return lines.select(
        *IMPORT_KEY,
        "line_pos",
        "ig_tick",
        "rewind",
        (F.col("rewinds") + F.col("rewind").cast("long")).alias("branch"),
        F.coalesce(F.col("resumed_at") <= F.col("ig_tick"), F.lit(False)).alias(
            "abandoned"
        ),
    )


def drop_rolled_back_lines(log_lines: DataFrame) -> DataFrame:
    """Drop log lines rolled back by a save reload, so each tick belongs to a single timeline."""
    join_key = [*IMPORT_KEY, "line_pos"]
    rolled_back_keys = (
        surviving_timeline(log_lines).filter("abandoned").select(*join_key)
    )
    return lookup(
        log_lines, rolled_back_keys, join_key, "left_anti", spread_by=["line_pos"]
    )


def _extract_scalar_tokens(log_lines: DataFrame, *types: str) -> DataFrame:
    """Extract the well-formed data tokens of the given types, with or without a subtype."""
    candidate_lines = log_lines.filter(reduce(or_, map(F.col("line").contains, types)))
    tokens = parsing.parse_logs(candidate_lines).tokens
    valid_tokens = tokens.filter(is_fact_type(types) & ~F.expr(parsing.HAS_EXTRA_COLON))
    return valid_tokens.withColumn("amount", number("value"))
