"""Mix sources to target weights using Poisson resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogledger.llm.copies import explode_copies, number_duplicates, row_fingerprint
from cogledger.llm.corpus import choose_partition_count, encode_utf8
from cogledger.operators.sizing import (
    lookup,
    checkpoint_with_size,
    checkpoint_rows,
    estimate_row_bytes,
)

_PARTITION_BYTES = 32 * 2**20
_HASH_BITS = 53


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    scale: float = 1.0,
    seed: int = 0,
    copy_column: str | None = "copy",
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share, and shuffle the result.

    A source's repetition rate is its target size divided by its actual size, where a document's
    size is its text length in bytes plus one. Each document's copy count is Poisson distributed with
    that mean, drawn by inverse transform sampling from a hash of ``seed``, ``doc_id`` and ``text``.
    The expected output size is ``scale`` times the input size. Targets are proportional to
    ``weights`` or, if omitted, to each source's size raised to the power ``1 / temperature``.

    The result has all input columns plus the copy index in ``copy_column``, which replaces any
    existing column of that name. Read in order, its partitions form a global shuffle that does not
    depend on the input partitioning. A null source is treated as its own source, null text as empty,
    and a null id is hashed like any other. Duplicate rows get independent copy counts and shuffle
    positions, so they are neither dropped as a group nor skewed into one partition. Sources missing
    from ``weights`` are dropped, weights of sources missing from the data are redistributed to the
    others, and an empty input returns no rows.
    """
    if (
        temperature <= 0
        or scale < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "weights and scale must not be negative, and temperature must be positive"
        )
    if copy_column:
        documents = documents.drop(copy_column)
    rows = documents.select(
        row_fingerprint(documents, seed).alias("fingerprint"),
        (F.octet_length(encode_utf8("text")) + 1).alias("size"),
        estimate_row_bytes(documents).alias("bytes"),
        F.struct("*").alias("row"),
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct(F.col("row.source").cast("string").alias("source")).alias("key")
    totals = (F.sum(name).alias(name) for name in ("size", "bytes"))
    stats = checkpoint_rows(
        rows.groupBy("fingerprint", join_key).agg(F.count("*").alias("copies"), *totals)
    )
    ((max_duplicates,),) = stats.select(F.max("copies")).fillna(0).collect()

    rates = _compute_repetition_rates(stats, weights, temperature, scale)
    cdfs = checkpoint_with_size(_build_poisson_cdfs(rates))
    ((expected_bytes,),) = rates.select(F.sum(F.col("rate") * F.col("bytes"))).collect()
    ((max_copies,),) = cdfs.rows.select(
        F.max(F.col("fewest") + F.size("cumulative"))
    ).collect()

    # xxhash64 skips nulls, so a row's first occurrence gets the same draw with or without duplicates.
    sample_hash = F.xxhash64(
        F.lit(seed), "row.doc_id", "row.text", F.nullifzero("copy")
    )
    draws = number_duplicates(
        rows.select("fingerprint", "row"), stats, max_duplicates
    ).select(
        join_key,
        F.xxhash64("fingerprint", "copy").alias("fingerprint"),
        _hash_to_uniform(sample_hash).alias("draw"),
        "row",
    )
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= F.col("draw"))
    )
    joined = lookup(draws, cdfs, ["key"], spread_by=["fingerprint"])
    resampled = explode_copies(
        joined.select("fingerprint", "row", n_copies.alias("copies")), max_copies or 0
    )

    # The sort key is uniformly distributed, so range partitioning needs no sampling pass.
    n_partitions = choose_partition_count(
        rows.sparkSession, int(expected_bytes or 0), _PARTITION_BYTES
    )
    sort_key = _hash_to_uniform(F.xxhash64("fingerprint", "copy"))
    shuffled = resampled.repartitionById(
        n_partitions, (sort_key * n_partitions).cast("int")
    )
    copy_columns = [F.col("copy").alias(copy_column)] if copy_column else []
    return shuffled.sortWithinPartitions(sort_key).select("row.*", *copy_columns)


def _compute_repetition_rates(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    scale: float,
) -> DataFrame:
    """Return each source's mean copy count and total row bytes, omitting sources with a zero rate."""
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        cases = (
            F.when(F.col("key.source").eqNullSafe(source), float(source_weight))
            for source, source_weight in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    sizes = rows.groupBy("key").agg(
        F.sum("size").alias("size"), F.sum("bytes").alias("bytes")
    )
    sizes = checkpoint_rows(sizes.withColumn("weight", weight))
    ((total_size, total_weight),) = sizes.select(
        F.sum("size"), F.sum("weight")
    ).collect()
    size_per_weight = scale * total_size / total_weight if total_weight else 0.0
    rate = F.col("weight") * size_per_weight / F.col("size")
    return sizes.select("key", "bytes", rate.alias("rate")).filter("rate > 0")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson CDF, starting at the count in ``fewest``.

    The table covers nine standard deviations on each side of the mean; the remaining tail mass is
    below the resolution of the hash. The PMF is computed in log space to avoid underflow at large
    rates.
    """
    rate, count = F.col("rate"), F.col("count")
    margin = 9 * F.sqrt(rate) + 15
    counts = F.sequence(
        F.greatest(F.floor(rate - margin), F.lit(0)), F.ceil(rate + margin)
    )
    source_window = Window.partitionBy("key")
    cumulative_window = source_window.orderBy(count)
    return (
        rates.select("key", rate, F.explode(counts).alias("count"))
        .withColumn(
            "log_mass",
            F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(cumulative_window),
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn("up_to", F.sum("mass").over(cumulative_window))
        .withColumn("up_to", F.col("up_to") / F.max("up_to").over(source_window))
        .groupBy("key")
        .agg(F.min(count).alias("fewest"), F.collect_list("up_to").alias("cumulative"))
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 64 - _HASH_BITS) / float(2**_HASH_BITS)
