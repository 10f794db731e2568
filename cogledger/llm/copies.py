"""Replicate rows and number duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.operators.sizing import checkpoint_with_size, repartition_fixed

_COPIES_PER_CHUNK = 1024


def explode_copies(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 0 in a ``copy`` column.

    ``max_copies`` is an upper bound on ``copies``. If it is large, the copies are split into chunks
    and repartitioned by ``fingerprint`` and chunk before being exploded, so that no task has to
    write all copies of one row.
    """
    df = df.filter("copies > 0")
    last_copy = F.col("copies").cast("long") - 1
    if max_copies <= _COPIES_PER_CHUNK:
        return _explode_copy_numbers(df, F.sequence(F.lit(0), last_copy))
    chunks = _explode_copy_numbers(
        df, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_CHUNK))
    )
    last_in_chunk = F.least(last_copy, F.col("copy") + _COPIES_PER_CHUNK - 1)
    return _explode_copy_numbers(
        repartition_fixed(chunks, "fingerprint", "copy"),
        F.sequence("copy", last_in_chunk),
    )


def row_fingerprint(df: DataFrame, seed: int) -> Column:
    """Hash the whole row, adding null flags and JSON as Spark's hash skips nulls and rejects maps."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        is_nested = dtype.startswith(("array", "map", "struct", "variant"))
        hash_inputs += [column.isNull(), F.to_json(column) if is_nested else column]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def number_duplicates(
    df: DataFrame, fingerprint_counts: DataFrame, max_copies: int
) -> DataFrame:
    """Give each duplicate of a row its own ``copy`` number, so it can be processed independently.

    ``df`` has a ``fingerprint`` and the ``row`` as a struct. ``fingerprint_counts`` has the number
    of ``copies`` of each fingerprint, which is at most ``max_copies``.

    Duplicates are aggregated into one row with a count and exploded again. Unique rows skip that
    shuffle if the set of duplicated fingerprints is small enough to broadcast.
    """
    with_default_copy = df.withColumn("copy", F.lit(0).cast("long"))
    if max_copies <= 1:
        return with_default_copy

    def assign_copy_numbers(subset: DataFrame) -> DataFrame:
        aggregations = F.first("row").alias("row"), F.count("*").alias("copies")
        return explode_copies(
            subset.groupBy("fingerprint").agg(*aggregations), max_copies
        ).drop("copies")

    duplicate_keys = checkpoint_with_size(
        fingerprint_counts.filter("copies > 1").select("fingerprint")
    )
    if not duplicate_keys.fits_broadcast:
        return assign_copy_numbers(df)
    duplicates = assign_copy_numbers(
        df.join(duplicate_keys.join_side(), "fingerprint", "left_semi")
    )
    return with_default_copy.join(
        duplicate_keys.join_side(), "fingerprint", "left_anti"
    ).unionByName(duplicates)


def _explode_copy_numbers(df: DataFrame, copy_numbers: Column) -> DataFrame:
    # Spark's Generate drops unneeded input columns by position, and nested column pruning shifts
    # the columns that follow a struct. The columns to be dropped must therefore come first.
    other_columns = df.drop("copy", "copies").columns
    with_copy_numbers = df.select(copy_numbers.alias("copy"), "copies", *other_columns)
    return with_copy_numbers.withColumn("copy", F.explode("copy"))
