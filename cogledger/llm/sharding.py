"""Shuffle a corpus into training shards with a two-pass external shuffle."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cogledger.llm import arrays
from cogledger.llm.copies import explode_copies, number_duplicates, row_fingerprint
from cogledger.operators.sizing import checkpoint_rows, estimate_row_bytes
from cogledger.sources.filesystem import literal

_BATCHES_PER_BUCKET = 8


def write_shards(
    records: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Write all records in random order to ``output_dir/shard=N`` and return the written table.

    The first pass partitions the records by a seeded hash into buckets of about ``bucket_bytes``.
    The second applies an in-memory Fisher-Yates shuffle to each bucket and writes it. The
    concatenated buckets form a uniform permutation, which is split into ``n_shards`` shards whose
    row counts differ by at most one. Reading a shard's files in name order yields its rows sorted
    by the zero-based ``slot``.

    The order depends on the records, ``seed`` and ``bucket_bytes``, not on input partitioning or
    task retries. Every row is preserved, including null and empty values, and duplicate rows are
    shuffled independently. Input columns named ``shard`` or ``slot`` are replaced. Empty input
    produces an empty directory. ``output_dir`` must not already exist.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    rows = records.select(
        row_fingerprint(records, seed).alias("fingerprint"),
        estimate_row_bytes(records).alias("bytes"),
        F.struct("*").alias("row"),
    )
    aggregates = F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
    fingerprint_stats = checkpoint_rows(rows.groupBy("fingerprint").agg(*aggregates))
    ((total_bytes, max_copies),) = (
        fingerprint_stats.select(F.sum("bytes"), F.max("copies")).fillna(0).collect()
    )

    n_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    key = F.xxhash64("fingerprint", "copy").alias("key")
    bucket = F.pmod(key, F.lit(n_buckets)).cast("int").alias("bucket")
    bucket_counts = (
        explode_copies(fingerprint_stats, max_copies).groupBy(bucket).count().toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    offsets = spark.sparkContext.broadcast(arrays.lengths_to_offsets(counts))

    def shuffle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = list(batches)
        if buffered:
            buffered = pa.concat_batches(buffered)
            yield from _shuffle_bucket(buffered, offsets.value, n_shards, seed)

    bucketed = number_duplicates(
        rows.drop("bytes"), fingerprint_stats, max_copies
    ).select("row", key, bucket)
    schema = (
        StructType([rows.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    sharded = bucketed.repartitionById(n_buckets, "bucket").mapInArrow(
        shuffle_partition, schema
    )
    sharded = sharded.select("row.*", "shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return spark.read.schema(sharded.schema).parquet(literal(output_dir))


def fisher_yates(size: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniform random permutation of ``range(size)`` using the Fisher-Yates shuffle."""
    order = list(range(size))
    indices = np.arange(size)[::-1]
    for i, j in zip(indices.tolist(), rng.integers(indices + 1).tolist()):
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def _shuffle_bucket(
    bucket: pa.RecordBatch, offsets: np.ndarray, n_shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Shuffle one bucket, sorting by key first so the result is independent of input row order."""
    bucket_id = bucket["bucket"][0].as_py()
    total_rows = offsets[-1]
    if len(bucket) != offsets[bucket_id + 1] - offsets[bucket_id]:
        raise RuntimeError(
            "the records changed after they were counted; store them first"
        )
    rng = np.random.default_rng([seed % 2**64, bucket_id])
    order = np.argsort(bucket["key"].to_numpy())[fisher_yates(len(bucket), rng)]
    positions = offsets[bucket_id] + np.arange(len(bucket))
    shard = positions * n_shards // total_rows
    slot = positions - (shard * total_rows + n_shards - 1) // n_shards
    for chunk in np.array_split(
        np.arange(len(bucket)), min(len(bucket), _BATCHES_PER_BUCKET)
    ):
        columns = [
            bucket["row"].take(order[chunk]),
            shard[chunk].astype(np.int32),
            slot[chunk],
        ]
        yield pa.record_batch(columns, ["row", "shard", "slot"])
