from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cogledger.llm.sharding import fisher_yates, write_shards
from tests.llm.support import edge_case_rows, documents
from tests.support import TIGHT_LIMITS, configured, tuples


def test_fisher_yates_permutations_are_approximately_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert (
        len(permutation_counts) == 24
        and 400
        < min(permutation_counts.values())
        < max(permutation_counts.values())
        < 600
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, tmp_path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(3000)] + edge_case_rows(5000)
    rows += [(-1, "a third of all rows")] * 1500

    def write(name, n_partitions, seed=0):
        docs_df = documents(spark, rows, n_partitions).selectExpr(
            "*", "map(1, 2) m", "'x' AS Shard"
        )
        return write_shards(
            docs_df, str(tmp_path / name), 7, seed, bucket_bytes=200_000
        )

    result = write("first", 3)
    assert Counter(tuples(result, "doc_id", "text")) == Counter(rows)
    assert result.select("`a.b`", "row", "m").first() == ("a.b", "row", {1: 2})

    shard_sizes = []
    for shard in range(7):
        files = sorted((tmp_path / "first" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert 150 < sum(row["doc_id"] == -1 for row in shard_rows) < 280
        shard_sizes.append(len(shard_rows))
    assert max(shard_sizes) - min(shard_sizes) <= 1

    assignments = tuples(result, "shard", "slot", "doc_id")
    ids = [doc_id for _, _, doc_id in assignments if doc_id in range(3000)]
    assert abs(np.corrcoef(ids, range(3000))[0, 1]) < 0.06
    with configured(spark, TIGHT_LIMITS):
        assert tuples(write("second", 5), "shard", "slot", "doc_id") == assignments
    assert tuples(write("third", 3, seed=1), "shard", "slot", "doc_id") != assignments


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    docs_df = documents(spark, [(None, None)] * count)
    assert (
        tuples(write_shards(docs_df, str(tmp_path / "out"), 24), "slot")
        == [(0,)] * count
    )
