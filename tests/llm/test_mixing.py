import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cogledger.llm import mixing
from cogledger.llm.mixing import mix_sources
from tests.llm.support import edge_case_rows, plan_uses_python, with_conflicting_columns
from tests.support import TIGHT_LIMITS, configured, make_df, tuples

SCHEMA = "doc_id bigint, text string, source string"


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_inverse_poisson_cdf(spark):
    rows = [(doc_id, "w" * (doc_id % 50), "web") for doc_id in range(900)]
    rows += [(1000, "tiny", "rare"), (1001, None, "rare"), (1002, "unwanted", "other")]
    rows += [(*row, None) for row in edge_case_rows(2000)]
    weights = {"web": 3, "rare": 1, None: 16}
    source_bytes = Counter()
    for _, text, source in rows:
        source_bytes[source] += len((text or "").encode()) + 1
    docs_df = with_conflicting_columns(make_df(spark, rows, SCHEMA))

    duplicate_index = (
        F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("source")) - 1
    )
    hash_col = F.xxhash64(
        F.lit(0), "doc_id", "text", F.nullifzero(duplicate_index.cast("long"))
    )
    expected = Counter()
    for *row, row_hash in docs_df.select(
        "doc_id", "text", "source", hash_col
    ).collect():
        if row[2] in weights:
            rate = weights[row[2]] / 20 * source_bytes.total() / source_bytes[row[2]]
            expected[tuple(row)] += poisson_quantile(rate, row_hash % 2**64 / 2**64)
    mixed_df = mix_sources(docs_df, {**weights, "absent": 5})
    assert Counter(tuples(mixed_df, "doc_id", "text", "source")) == expected
    assert mixed_df.columns == [*docs_df.columns, "copy"] and not plan_uses_python(
        mixed_df
    )

    n_copies = expected[1000, "tiny", "rare"]
    assert n_copies > 1024
    assert tuples(mixed_df.filter("doc_id = 1000"), "copy") == [
        (copy,) for copy in range(n_copies)
    ]


def test_temperature_sampling_shares_and_order_are_independent_of_partitioning(spark):
    rows = [
        (doc_id, "same text", "big" if doc_id < 9000 else "small")
        for doc_id in range(10_000)
    ]
    docs_df = make_df(spark, rows, SCHEMA).withColumn("copy", F.lit("replaced"))
    mixed_rows = mix_sources(docs_df).collect()
    assert len(mixed_rows) == pytest.approx(10_000, rel=0.04)
    for segment in (mixed_rows[:3000], mixed_rows[-3000:]):
        assert sum(row.source == "small" for row in segment) == pytest.approx(
            750, rel=0.12
        )
    with configured(spark, TIGHT_LIMITS):
        rerun_df = mix_sources(docs_df.repartition(5)).select(
            "doc_id", "source", "copy"
        )
        assert rerun_df.collect() == [
            (row.doc_id, row.source, row["copy"]) for row in mixed_rows
        ]


@pytest.mark.parametrize("limits", [{}, TIGHT_LIMITS], ids=["broadcast", "shuffled"])
def test_duplicate_rows_are_sampled_and_partitioned_independently(
    spark, monkeypatch, limits
):
    monkeypatch.setattr(mixing, "_PARTITION_BYTES", 100_000)
    rows = [(doc_id, "some text", "web") for doc_id in range(6000)]
    rows += [(-1, "same text", "web")] * 3000
    with configured(spark, limits):
        mixed_df = mix_sources(make_df(spark, rows, SCHEMA))
        assignments = mixed_df.select(
            "doc_id", "copy", F.spark_partition_id()
        ).collect()
    duplicates = [
        (copy, partition) for doc_id, copy, partition in assignments if doc_id == -1
    ]
    assert len(duplicates) == pytest.approx(3000, rel=0.06) and not plan_uses_python(
        mixed_df
    )
    assert sum(copy == 0 for copy, _ in duplicates) == pytest.approx(
        3000 * (1 - 1 / math.e), rel=0.05
    )
    partition_counts = Counter(partition for _, partition in duplicates)
    assert len(partition_counts) >= 4 and max(partition_counts.values()) < 1.5 * len(
        duplicates
    ) / len(partition_counts)


def test_empty_input_and_empty_or_negative_weights(spark):
    assert mix_sources(make_df(spark, [], SCHEMA)).collect() == []
    assert mix_sources(make_df(spark, [(1, "text", "web")], SCHEMA), {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(make_df(spark, [], SCHEMA), {"web": -1})
