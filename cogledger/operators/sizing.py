"""Size-aware join, repartition and checkpoint helpers.

A single game, import or name may account for a large share of all rows, and seemingly small
tables, such as one row per game, still grow with the data. Inputs are therefore measured before
being broadcast or held in task memory, and there is always a fallback for oversized inputs.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from cogledger import settings
from cogledger.session import ensure_shared_folder, unless_set

_SAMPLE_FRACTION = 0.01
_MAX_SKEW_FACTOR = 4


class SizedCheckpoint(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= settings.BROADCAST_BYTES.of(self.rows.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the rows with a broadcast hint if they fit, or a sort-merge join hint otherwise."""
        return (
            F.broadcast(self.rows) if self.fits_broadcast else self.rows.hint("merge")
        )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder so that they survive executor loss."""
    spark = rows.sparkSession
    ensure_shared_folder(spark)
    # Re-alias the columns to avoid ambiguous references when the result is joined to its source.
    checkpointed_df = rows.toDF(*rows.columns).checkpoint()
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop it soon
    # reaches millions of digits and stalls planning, so discard it once it exceeds a 64-bit long.
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    create_args = query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    return DataFrame(spark._jsparkSession.internalCreateDataFrame(*create_args), spark)


def checkpoint_with_size(rows: DataFrame) -> SizedCheckpoint:
    """Checkpoint the rows and compute their count and estimated size in bytes."""
    checkpointed_df = checkpoint_rows(rows)
    ((row_count, size_bytes),) = checkpointed_df.select(
        F.count("*"), F.sum(estimate_row_bytes(rows))
    ).collect()
    return SizedCheckpoint(checkpointed_df, row_count, size_bytes or 0)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return a column that estimates each row's in-memory size in bytes."""
    return F.expr(" + ".join(["16L", *map(_field_bytes_sql, rows.schema)]))


def repartition_fixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed partition count ahead of a compute-heavy step on a small input.

    Adaptive query execution only considers byte size and would otherwise coalesce the partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a bounded partition size ahead of aggregations and windows that include the keys.

    When nearly every row is its own group, map-side aggregation saves nothing, holds a whole file
    split in memory and reorders rows that would compress well. Shuffling first avoids this, and
    downstream steps need no further shuffle. If a sample reveals a hot key, round-robin partitioning
    is used instead, so that the key is partially aggregated across many tasks before the final merge.
    """
    spark = rows.sparkSession
    key_counts = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .sample(_SAMPLE_FRACTION, 0)
        .groupBy("key")
        .count()
    )
    ((sample_count, max_key_count),) = (
        key_counts.select(F.sum("count"), F.max("count")).fillna(0).collect()
    )
    target_partitions = (
        sample_count / _SAMPLE_FRACTION / settings.ROWS_PER_TASK.of(spark)
    )
    # Above this threshold, a task buffers all its output to sort it, so stay within it where possible.
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_partitions = math.ceil(
        max(
            min(target_partitions, bypass_threshold),
            target_partitions / _MAX_SKEW_FACTOR,
        )
    )
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    if max_key_count / _SAMPLE_FRACTION > settings.ROWS_PER_KEY.of(spark):
        return rows.repartition(num_partitions)
    return rows.repartition(num_partitions, *keys)


def bounded_splits(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes the table's file splits by row count.

    Spark sizes splits by bytes on disk, so a split of highly compressed files can take gigabytes in
    memory. A task writing to many partitions buffers all of it and spills before the shuffle write.
    A split is still at least one row group, and a split count already set on the session is kept.
    """
    spark = df.sparkSession
    target_splits = math.ceil(
        df.count() / settings.ROWS_PER_TASK.of(spark) / _MAX_SKEW_FACTOR
    )
    num_splits = max(target_splits, spark.sparkContext.defaultParallelism)
    return unless_set(spark, {"spark.sql.files.minPartitionNum": str(num_splits)})


def lookup(
    rows: DataFrame,
    other: DataFrame | SizedCheckpoint,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, to ``other``, whose keys are not.

    Broadcast ``other`` if it is within the size limit, and fall back to ``salted_join`` otherwise.
    """
    other = other if isinstance(other, SizedCheckpoint) else checkpoint_with_size(other)
    if other.fits_broadcast:
        return rows.join(other.join_side(), list(on), how)
    return salted_join(
        rows, other.rows, on, how, spread_by=spread_by, skewed_like=skewed_like
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting the hot keys in ``rows`` with a hash of ``spread_by``.

    Hot keys are detected by counting ``rows``, or ``skewed_like`` where that is cheaper to compute.
    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    on = list(on)
    skew_source_df = rows if skewed_like is None else skewed_like
    hot_keys = checkpoint_with_size(
        _find_oversized_groups(skew_source_df, on, settings.ROWS_PER_KEY)
    ).join_side()
    num_salts = F.coalesce("_parts", F.lit(1))
    # Derive the salt from the row's content so that it is deterministic across task retries.
    salted_df = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = other.join(hot_keys, on, "left").withColumn("_salt", all_salts)
    joined_df = salted_df.drop("_parts").join(
        replicated_df.drop("_parts").hint("merge"), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")


def split_by_size(
    rows: DataFrame, keys: Sequence[str], limit: settings.ConfigLimit
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups within the limit and oversized groups (None if there are none)."""
    oversized_keys = _find_oversized_groups(rows, keys, limit)
    if oversized_keys.isEmpty():
        return rows, None
    oversized_keys = checkpoint_with_size(oversized_keys).join_side()
    return rows.join(oversized_keys, list(keys), "left_anti"), rows.join(
        oversized_keys, list(keys), "left_semi"
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers in ``order_by`` order, per key or globally if ``keys`` is empty.

    Rows are sorted into evenly sized range partitions, regardless of ties, and only the
    per-partition counts pass through a window. Keys must not be null.
    """
    sort_cols = [*keys, *order_by, "_at"]
    row_id = F.monotonically_increasing_id()
    sorted_df = (
        checkpoint_rows(rows)
        .withColumn("_at", row_id)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df = checkpoint_rows(
        sorted_df.withColumns({"_at": row_id, "_range": F.spark_partition_id()})
    )

    range_stats = sorted_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_n"), F.max("_at").alias("_end")
    )
    last_row_number = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")) - 1
    offsets = range_stats.select(
        *keys, "_range", (last_row_number - F.col("_end")).alias("_shift")
    )
    with_offsets = lookup(sorted_df, offsets, [*keys, "_range"], spread_by=["_at"])
    return with_offsets.select(
        *rows.columns, (F.col("_at") + F.col("_shift")).alias(output_col)
    )


def _find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limit: settings.ConfigLimit
) -> DataFrame:
    """Return the keys whose row count exceeds the limit, with the number of buckets each needs."""
    num_buckets = F.ceil(F.count("*") / limit.of(rows.sparkSession))
    return rows.groupBy(*keys).agg(num_buckets.alias("_parts")).filter("_parts > 1")


def _field_bytes_sql(field: StructField) -> str:
    data_type = field.dataType
    quoted_name = "`" + field.name.replace("`", "``") + "`"
    if isinstance(data_type, (NumericType, BooleanType, TimestampNTZType)):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8L * coalesce(array_size({quoted_name}), 0)"
    return f"16 + coalesce(octet_length(string({quoted_name})), 0)"
