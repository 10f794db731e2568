import numpy as np
import pytest

from cogledger.llm import graph_search
from cogledger.llm.graph_search import find_nearest_neighbours
from cogledger.llm.neighbour_graph import build_graph
from tests.llm.support import with_conflicting_columns
from tests.support import tuples


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def test_graph_and_search_have_high_recall(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 16)) * rng.uniform(0.7, 1.3, (3000, 1))).astype(
        "f4"
    )
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    dot_products = np.einsum("ik,jk->ij", vectors, vectors, dtype=float)
    np.fill_diagonal(dot_products, -np.inf)

    graph = build_graph(embeddings_df, degree=12)
    unique_ids = np.array([0, *(i for i in range(3000) if i % 3)])
    nearest = np.argsort(-dot_products[np.ix_(unique_ids, unique_ids)], axis=1)[:, :5]
    hits = [np.isin(nearest[row.node], row.links) for row in graph.nodes.collect()]
    assert graph.size == len(unique_ids) and np.mean(hits) > 0.7

    results = find_nearest_neighbours(
        graph, embeddings_df.filter("vec_id % 20 = 0"), k=10, beam=32
    ).collect()
    ground_truth = np.argsort(-dot_products[::20], axis=1, kind="stable")[:, :10]
    assert len(results) == ground_truth.size
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 20] for row in results])
        >= 0.9
    )
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id])
        for row in results
    )


def test_single_pass_graph_has_high_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 32)).astype("f4")
    graph = build_graph(
        embeddings(spark, list(enumerate(vectors.tolist()))), 12, tolerance=1.0
    )
    dot_products = vectors[:200] @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    nearest = np.argsort(-dot_products, axis=1)[:, :5]
    rows = graph.nodes.filter("node < 200").collect()
    assert np.mean([np.isin(nearest[row.node], row.links) for row in rows]) > 0.85


def test_search_over_split_and_replicated_shards_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_search, "_NODES_PER_SHARD", 1600)
    monkeypatch.setattr(graph_search, "_LINKS_PER_SHARD", 3000)
    monkeypatch.setattr(graph_search, "_QUERY_BYTES_PER_TASK", 20_000)
    vectors = np.random.default_rng(2).normal(size=(300, 8)).astype("f4")
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    dot_products = np.einsum("ik,jk->ij", vectors, vectors, dtype=float)
    np.fill_diagonal(dot_products, -np.inf)
    result_df = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), k=5
    )
    ground_truth = np.argsort(-dot_products[::20], axis=1)[:, :5]
    assert [row[2] for row in tuples(result_df)] == ground_truth.ravel().tolist()


def test_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0]),
        (4, [-2.0, 3.0]),
        (0, [1.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [-3.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = embeddings(spark, rows)
    result_df = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id NOT IN (0, 2, 3)")
    )
    assert tuples(result_df) == [
        *((1, rank, vec_id, 1.0) for rank, vec_id in enumerate([0, 2, 3], 1)),
        (1, 4, 4, -2.0),
        (4, 1, 0, 13.0),
        *((4, rank, vec_id, -2.0) for rank, vec_id in enumerate([1, 2, 3], 2)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        find_nearest_neighbours(build_graph(embeddings_df), embeddings_df).collect()
        == []
    )
