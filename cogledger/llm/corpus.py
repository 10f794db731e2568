"""Helpers for normalising input documents and distributing them to tasks in size-bounded blocks."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cogledger.llm import arrays

# Bytes of text a task processes at once. A longer text is never split; it gets its own block.
BLOCK_BYTES = 6 * 2**20

# Columns that route a row from a block to a partition, and the result back to the block.
ROUTING_SCHEMA = "part int, block long"

# Partitions are sized for about 1.5 GB per executor core. Set this multiplier for larger executors.
_PARTITION_SCALE_KEY = "spark.cogledger.llm.partScale"

# Maximum task count. With more groups than this, a task processes several sequentially.
_MOST_TASKS = 100_000

_ROW_OVERHEAD_BYTES = 64
_BLOCKS_PER_TASK = 2**24


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def get_unique_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` and binary ``text``.

    Rows with a null id are dropped. Duplicate ids are deduplicated by keeping the maximum text.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    if not has_duplicate_keys(texts, "doc_id"):
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def has_duplicate_keys(rows: DataFrame, key: str) -> bool:
    """Check for duplicate keys. This shuffles only keys and usually avoids a full-row shuffle."""
    return (
        rows.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").count()
        > 0
    )


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Yield slices of a text column that hold at most ``max_bytes``, or a single text."""
    return arrays.lots(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Rebatch a task's rows into blocks by ``text`` size, with block ids unique within the job."""
    first_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    return enumerate(_rebatch(batches, max_bytes), first_id)


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as its own batch, for rows that hold an entire block."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def split_by_partition(
    block: pa.Scalar, partition_ids: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return ``ROUTING_SCHEMA`` columns and offsets that split a block into a row per partition.

    The block's values must be sorted by partition id.
    """
    offsets = arrays.run_offsets(partition_ids)
    partition_ids = partition_ids[offsets[:-1]].astype(np.int32)
    return {
        "part": partition_ids,
        "block": pa.repeat(block, len(partition_ids)),
    }, offsets


def choose_partition_count(spark: SparkSession, size: int, size_per_part: int) -> int:
    """Choose a count that bounds partition size and uses all cores unless the input is tiny."""
    size_per_part *= int(spark.conf.get(_PARTITION_SCALE_KEY, "1"))
    parallelism = min(spark.sparkContext.defaultParallelism, 16 * size // size_per_part)
    return max(1, parallelism, math.ceil(size / size_per_part))


def group_by_partition(
    rows: DataFrame, n_partitions: int, part: Column | None = None
) -> GroupedData:
    """Group by a zero-based ``part`` column, with one task per partition up to the task limit."""
    # Re-alias the columns so that two views of the same table can be cogrouped.
    part = (F.col("part") if part is None else part).cast("int")
    rows = rows.toDF(*rows.columns).withColumn("part", part)
    if n_partitions > _MOST_TASKS:
        return rows.repartition(_MOST_TASKS, "part").groupBy("part")
    return rows.repartitionById(n_partitions, "part").groupBy("part")


def group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group by ``block``, with roughly one task per block regardless of its encoded size."""
    return rows.repartition(min(max(n_blocks, 1), _MOST_TASKS), "block").groupBy(
        "block"
    )


def _rebatch(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        *full_chunks, last_chunk = iter_text_chunks(table["text"], max_bytes)
        yield from (table[chunk] for chunk in full_chunks)
        buffered = table[last_chunk].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
