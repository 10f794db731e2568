"""Ordered time-series operators that avoid sorting a whole series in a single task.

A plain window shuffles all rows of a key to one task. These operators split each series into blocks
by its order column (one game day of ticks by default). Blocks are processed in parallel, and only
per-block summaries are combined across the series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogledger.functions.kinds import all_not_null
from cogledger.functions.numbers import floor_div
from cogledger.model import TICKS_PER_DAY

TICK_BLOCK_WIDTHS = (TICKS_PER_DAY,)

# Nested block widths for positions anywhere in the bigint range. However they are distributed, no
# window partition on any of the three levels holds more than about four million positions.
POSITION_BLOCK_WIDTHS = (2**20, 2**22)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows of a series, or all following rows if ``backward``.

    ``within`` aggregates over a window, ``summarise`` reduces a block given its row ordering, and
    ``combine`` merges the block-local result with the value carried over from other blocks.
    """

    value: Column
    within: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def previous(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        _to_column(value),
        within=lambda values: F.last(values, ignorenulls=True),
        summarise=lambda values, order: F.max_by(
            values, F.when(values.isNotNull(), order)
        ),
        combine=F.coalesce,
    )


def sum_before(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the sum of all preceding rows, or 0 if there are none."""
    return RunningAggregate(
        _to_column(value),
        within=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def sum_after(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the sum of all following rows, or 0 if there are none."""
    return replace(sum_before(value), backward=True)


def min_after(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the minimum of all following rows, or null if there are none."""
    return RunningAggregate(
        _to_column(value),
        F.min,
        lambda values, _: F.min(values),
        F.least,
        backward=True,
    )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    widths: Sequence[int] = TICK_BLOCK_WIDTHS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per keyword argument, computed over each series.

    ``order_by`` must uniquely identify the rows of a series. Its first column must be an integer
    and is bucketed into blocks of ``widths[0]``. Further widths group those blocks recursively.
    Key and order columns must not be null.
    """
    if not widths:
        return rows.withColumns(
            {
                name: _aggregate_over_window(agg, keys, order_by)
                for name, agg in aggregates.items()
            }
        )

    block_col = f"_block{len(widths)}"
    block_keys = [*keys, block_col]
    # The blocks feed both sides of a join, and Spark reuses the exchange only if both plans match.
    # Apply the null filters up front and prevent column pruning so that they stay identical.
    blocks_df = (
        rows.filter(all_not_null(keys))
        .withColumn(block_col, F.zeroifnull(floor_div(order_by[0], widths[0])))
        .repartition(*block_keys)
    )
    pruning_guard = F.max(F.hash(*(name for name in rows.columns if name not in keys)))

    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    summary_exprs = (
        agg.summarise(agg.value, sort_key).alias(name)
        for name, agg in aggregates.items()
    )
    summaries_df = blocks_df.groupBy(*block_keys).agg(
        *summary_exprs, pruning_guard.alias("_unpruned")
    )
    summaries_df = summaries_df.filter("_unpruned IS NOT NULL").drop("_unpruned")

    carry_aggs = {
        f"_{name}": replace(agg, value=F.col(name)) for name, agg in aggregates.items()
    }
    carry_df = add_running_aggregates(
        summaries_df, keys, [block_col], widths[1:], **carry_aggs
    )
    carry_df = carry_df.filter(reduce(or_, map(F.isnotnull, carry_aggs))).select(
        *block_keys, *carry_aggs
    )

    return (
        add_running_aggregates(blocks_df, block_keys, order_by, (), **aggregates)
        .join(carry_df, block_keys, "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .drop(block_col, *carry_aggs)
    )


def with_previous_row(
    series_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``prev_tick`` and ``prev_<value>`` from the preceding row, dropping each series' first row.

    Only the first and last row of each block are shuffled across blocks. The input must have one
    row per key and tick.
    """
    row_struct = F.struct(
        F.col("ig_tick").alias("prev_tick"), F.col(value).alias(f"prev_{value}")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("ig_tick")
    lagged_df = series_df.withColumn(
        "_block", floor_div("ig_tick", TICKS_PER_DAY)
    ).withColumns(
        {
            "_before": F.lag(row_struct).over(block_window),
            "_next": F.lead("ig_tick").over(block_window),
        }
    )
    boundary_df = (
        lagged_df.filter("_before IS NULL OR _next IS NULL")
        .withColumn(
            "_edge",
            F.lag(row_struct).over(Window.partitionBy(*keys).orderBy("ig_tick")),
        )
        .filter("_before IS NULL AND _edge IS NOT NULL")
        .select(*series_df.columns, "_edge.*")
    )
    return (
        lagged_df.filter("_before IS NOT NULL")
        .select(*series_df.columns, "_before.*")
        .union(boundary_df)
    )


def as_of_join(
    probe_df: DataFrame, series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each probe row to the latest series row with the same keys at or before its ``ig_tick``.

    The series must have one row per key and tick, with no nulls. Probe rows that precede the start
    of their series get nulls.
    """
    value_cols = [name for name in series_df.columns if name not in (*keys, "ig_tick")]
    union_df = series_df.withColumn("_is_probe", F.lit(False)).unionByName(
        probe_df.withColumn("_is_probe", F.lit(True)), allowMissingColumns=True
    )
    fill_aggs = {f"known_{name}": previous(name) for name in value_cols}
    filled_df = add_running_aggregates(
        union_df, keys, ["ig_tick", "_is_probe"], **fill_aggs
    ).filter("_is_probe")
    return filled_df.select(
        *probe_df.columns, *(F.col(f"known_{name}").alias(name) for name in value_cols)
    )


def find_runs(
    series_df: DataFrame,
    keys: Sequence[str],
    state: Column,
    value: Column | str,
    wanted: Column,
) -> DataFrame:
    """Find the maximal runs of consecutive rows, by ``ig_tick``, that share a non-null ``state``.

    Returns the keys, ``state``, ``start_tick``, ``end_tick``, ``length``, ``lowest`` (the minimum
    value) and ``next_tick`` (the tick of the row after the run) for runs that satisfy ``wanted``.
    """
    segments_df = series_df.select(
        *keys,
        floor_div("ig_tick", TICKS_PER_DAY).alias("_block"),
        state.alias("state"),
        F.col("ig_tick").alias("start_tick"),
        F.col("ig_tick").alias("end_tick"),
        F.lit(1).alias("length"),
        _to_column(value).alias("lowest"),
        F.lit(None).cast("long").alias("next_tick"),
    )
    daily_runs_df = _merge_adjacent_runs(segments_df, [*keys, "_block"])
    # Only a day's first and last run can extend into another day, so only those merge across blocks.
    is_boundary = (F.col("_run") == 1) | F.col("next_tick").isNull()
    segments_df = daily_runs_df.filter(is_boundary | wanted).withColumn(
        "_block", F.when(~is_boundary, F.col("_block"))
    )
    return (
        _merge_adjacent_runs(segments_df, [*keys, "_block"])
        .filter(wanted)
        .drop("_block", "_run")
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per key, as columns named by ``fractions``.

    Unlike Spark's ``percentile``, which collects a key's values in memory, this ranks them.
    """
    counts_df = rows.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    # asinh preserves order and distributes values of any magnitude and sign across the blocks.
    counts_df = counts_df.withColumn("_magnitude", F.floor(F.asinh(value) * 64))
    ranked_df = add_running_aggregates(
        counts_df,
        keys,
        ["_magnitude", value],
        widths=(1,),
        below=sum_before("_copies"),
        above=sum_after("_copies"),
    )
    cumulative_count = F.col("below") + F.col("_copies")

    def value_at_rank(rank: Column) -> Column:
        contains_rank = (F.col("below") <= rank) & (rank < cumulative_count)
        return F.max(F.when(contains_rank, F.col(value).cast("double")))

    def percentile(fraction: float) -> Column:
        rank = (cumulative_count + F.col("above") - 1) * fraction
        low = value_at_rank(F.floor(rank))
        high = value_at_rank(F.ceil(rank))
        weight = F.max(rank - F.floor(rank))
        return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked_df.groupBy(*keys).agg(
        *(percentile(p).alias(name) for name, p in fractions.items())
    )


def _aggregate_over_window(
    agg: RunningAggregate, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    direction = F.desc if agg.backward else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return agg.within(agg.value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _merge_adjacent_runs(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent segments with the same state. A segment with a ``next_tick`` ends its run."""
    window = Window.partitionBy(*keys).orderBy("start_tick")
    prev_open_state = F.lag(F.when(F.col("next_tick").isNull(), F.col("state"))).over(
        window
    )
    flagged_df = segments_df.withColumns(
        {
            "_opens": (~prev_open_state.eqNullSafe(F.col("state"))).cast("int"),
            "_next": F.coalesce("next_tick", F.lead("start_tick").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged_df.withColumn("_run", F.sum("_opens").over(cumulative_window))
        .groupBy(*keys, "_run", "state")
        .agg(
            F.min("start_tick").alias("start_tick"),
            F.max("end_tick").alias("end_tick"),
            F.sum("length").alias("length"),
            F.min("lowest").alias("lowest"),
            F.max_by("_next", "start_tick").alias("next_tick"),
        )
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
