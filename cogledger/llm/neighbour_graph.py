"""Build an inner-product nearest-neighbour graph with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour too. Each iteration joins
every node's candidate pool (its neighbours and reverse neighbours) to their vectors, compares them
pairwise, and updates each member's neighbour list with its best matches. Pool size is bounded, so
high-degree nodes cost no more than others.

Neighbour lists are initialised from overlapping cells of vectors with similar direction. With random
initialisation, larger tables need more iterations and produce a lower-quality graph, which makes
every search more expensive.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus
from cogledger.operators.sizing import add_row_numbers
from cogledger.sources.scratch import ScratchTable

BUNDLE_SCHEMA = "part long, rows binary"

_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, scores array<double>"
_NODES_PER_TASK = 2**14
_COMPONENTS_PER_TASK = 2**20
_PROPOSALS_PER_POOL = 4
_POOL_BATCH_SIZE = 128
_NODE_BATCH_SIZE = 2048
_RANDOM_LINKS = 3

# Each row lists a node's pools for at most this many tasks, bounding row size even for a node in all pools.
_TASKS_PER_ROW = 64

# Cell pivots are a bounded sample of the nodes. Cells far above their target size are split.
_MAX_PIVOTS = 2**14
_CELLS_PER_NODE = 8
_NODES_PER_CELL = 4096


class NeighbourGraph(NamedTuple):
    """The indexed ``rows``, and their distinct vectors as ``nodes`` with outgoing ``links``."""

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimensions: int


def build_graph(
    embeddings: DataFrame, degree: int = 32, tolerance: float = 0.1, seed: int = 0
) -> NeighbourGraph:
    """Build a graph over the ``vec_id`` and ``embedding`` rows that pass ``filter_valid_vectors``.

    Identical vectors are deduplicated into one node, so duplicates cannot fill each other's neighbour
    lists. Iteration stops once the fraction of updated list entries is at most ``tolerance``. Each
    node then links to its ``degree`` neighbours, up to ``degree`` reverse neighbours, a few random
    nodes and the node with the next id, which guarantees that every node is reachable.
    """
    valid_df, dimensions = filter_valid_vectors(embeddings)
    deduplicated = valid_df.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    numbered = add_row_numbers(deduplicated, [], ["vec_id"], "node").select(
        "node", "vector"
    )
    with ScratchTable(numbered, "vectors") as vectors:
        n_nodes = vectors.count()
        nodes_per_task = min(
            _NODES_PER_TASK, math.ceil(_COMPONENTS_PER_TASK / dimensions)
        )
        n_partitions = corpus.choose_partition_count(
            vectors.sparkSession, n_nodes, nodes_per_task
        )
        knn_df = _run_nn_descent(
            vectors, n_nodes, degree, n_partitions, tolerance, seed
        )
        edges = knn_df.select("node", F.inline(F.arrays_zip("neighbours", "scores")))
        reverse = _get_reverse_neighbours(edges, degree, F.desc("scores")).groupBy(
            F.col("hub").alias("node")
        )
        reverse = reverse.agg(F.sort_array(F.collect_list("member")).alias("reverse"))
        links = F.concat(
            "neighbours",
            F.coalesce("reverse", F.array()),
            sample_nodes(F.col("node"), _RANDOM_LINKS, n_nodes, seed),
            F.array((F.col("node") + 1) % max(n_nodes, 1)),
        )
        nodes = vectors.join(knn_df, "node").join(reverse, "node", "left")
        nodes = nodes.select("node", "vector", F.array_distinct(links).alias("links"))
        return NeighbourGraph(
            valid_df, ScratchTable(nodes, "graph").rows, n_nodes, dimensions
        )


def filter_valid_vectors(
    embeddings: DataFrame, dimensions: int | None = None
) -> tuple[DataFrame, int]:
    """Return the ``vec_id`` and ``vector`` of the valid rows, and the vector dimensionality.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically largest vector.
    Vectors are truncated or zero-padded to ``dimensions``, which defaults to the longest vector's
    length. Other columns are ignored.
    """
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    if corpus.has_duplicate_keys(embeddings, "vec_id"):
        df = df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    if dimensions is None:
        ((dimensions,),) = df.select(F.max(F.size("vector"))).fillna(1).collect()
    padding = F.array_repeat(F.lit(0).cast("float"), dimensions - F.size("vector"))
    return (
        df.withColumn("vector", F.slice(F.concat("vector", padding), 1, dimensions)),
        dimensions,
    )


def sample_nodes(key: Column, n_samples: int, n_nodes: int, seed: int) -> Column:
    """Sample up to ``n_samples`` distinct node ids deterministically from ``key`` and ``seed``."""
    indices = F.sequence(F.lit(1), F.lit(n_samples))
    nodes = F.transform(
        indices, lambda i: F.pmod(F.xxhash64(key, i, F.lit(seed)), max(n_nodes, 1))
    )
    return F.array_distinct(nodes)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    values, _ = arrays.from_lists(vectors)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def top_k_per_group(
    groups: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of each group's top ``k`` nodes, in descending score order.

    Duplicate (group, node) pairs are reduced to their first occurrence.
    """
    indices, _ = arrays.distinct(groups, nodes)
    _, ranks = np.unique(-scores[indices], return_inverse=True)
    indices = indices[arrays.stable_argsort(groups[indices], ranks)]
    return indices[
        arrays.concat_ranges(0, np.diff(arrays.run_offsets(groups[indices]))) < k
    ]


def merge_neighbour_lists(
    current: pa.Table, proposals: pa.Table, key: str, k: int
) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Merge each row's ``neighbours`` with the proposals for its key, keeping the top ``k``.

    ``current`` must be sorted by ``key``. Returns the merged columns, each entry's index in the
    concatenated input (current entries first, then proposals), and the list offsets.
    """
    combined = pa.concat_tables(
        [table.select([key, "neighbours", "scores"]) for table in (current, proposals)],
        promote_options="default",
    )
    nodes, offsets = arrays.from_lists(combined["neighbours"])
    scores, _ = arrays.from_lists(combined["scores"])
    groups = np.searchsorted(current[key].to_numpy(), combined[key].to_numpy()).repeat(
        np.diff(offsets)
    )
    top_idx = top_k_per_group(groups, nodes, scores, k)
    offsets = np.searchsorted(groups[top_idx], np.arange(len(current) + 1))
    columns = {
        key: current[key],
        "neighbours": arrays.to_lists(nodes[top_idx], offsets),
        "scores": arrays.to_lists(scores[top_idx], offsets),
    }
    return columns, top_idx, offsets


def serialise_bundles(table: pa.Table, partition_ids: np.ndarray) -> pa.Table:
    """Serialise each partition's rows as one Arrow IPC value, so Spark need not convert or sort them."""
    order = arrays.stable_argsort(partition_ids)
    table = table.take(order)
    offsets = arrays.run_offsets(partition_ids[order])
    bundles = []
    for start, end in pairwise(offsets):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table[start:end])
        bundles.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "part": partition_ids[order[offsets[:-1]]],
            "rows": pa.array(bundles, pa.binary()),
        }
    )


def deserialise_bundles(bundles: pa.Table) -> pa.Table:
    """Deserialise one or more bundles into a single table."""
    streams = (pa.ipc.open_stream(bundle.as_buffer()) for bundle in bundles["rows"])
    return pa.concat_tables(stream.read_all() for stream in streams)


def _score_threshold(k: int) -> Column:
    """Return the score a candidate must exceed to enter the top ``k``, or -inf if the list is not full."""
    return F.coalesce(F.get("scores", k - 1), F.lit(float("-inf"))).alias("floor")


def _init_neighbour_lists(
    vectors: DataFrame, n_nodes: int, degree: int, n_partitions: int, seed: int
) -> ScratchTable:
    """Initialise each node's neighbour list with its best matches in the cells of its nearest pivots."""
    knn_df = vectors.select(
        "node",
        F.array().cast("array<long>").alias("neighbours"),
        F.array().cast("array<double>").alias("scores"),
    )
    if not n_nodes:
        return ScratchTable(knn_df, "neighbours")
    cell_size = min(5 * math.isqrt(n_nodes), _NODES_PER_CELL)
    stride = math.ceil(max(cell_size / _CELLS_PER_NODE, n_nodes / _MAX_PIVOTS))
    sample = vectors.filter(F.col("node") % stride == 0).toArrow().sort_by("node")
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(to_matrix(sample["vector"]))

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "cells", _assign_cells(to_matrix(batch["vector"]), pivots_bc.value)
            )

    def propose_neighbours(members: pa.Table) -> pa.Table:
        proposals = _find_cell_candidates(
            members.sort_by("draw"), math.ceil(degree / 2)
        )
        return serialise_bundles(proposals, proposals["node"].to_numpy() % n_partitions)

    schema = f"node long, vector {dict(vectors.dtypes)['vector']}, cells array<long>"
    with ScratchTable(vectors.mapInArrow(add_cells, schema), "cells") as assignments:
        members = assignments.select("node", "vector", F.explode("cells").alias("cell"))
        split_counts = members.groupBy("cell").agg(
            F.ceil(F.count("*") / (1.5 * cell_size)).alias("n")
        )
        proposals = (
            members.join(F.broadcast(split_counts), "cell")
            .withColumn("draw", F.xxhash64("node", "cell", F.lit(seed)))
            .withColumn("piece", F.pmod("draw", "n"))
            .repartition(n_partitions, "cell", "piece")
            .groupBy("cell", "piece")
            .applyInArrow(propose_neighbours, BUNDLE_SCHEMA)
        )
        return ScratchTable(
            _merge_proposals(knn_df, proposals, degree, n_partitions), "neighbours"
        )


def _assign_cells(points: np.ndarray, pivots: np.ndarray) -> pa.Array:
    """Return each point's nearest pivots by cosine similarity, after centring on the pivots' centroid."""
    centroid = pivots.mean(axis=0, dtype=np.float64)
    k = min(_CELLS_PER_NODE, len(pivots))
    norms = np.linalg.norm(pivots - centroid, axis=1)
    directions = (pivots - centroid).T / np.where(norms > 0, norms, 1)
    cells = []
    for start in range(0, len(points), _POOL_BATCH_SIZE):
        scores = (points[start : start + _POOL_BATCH_SIZE] - centroid) @ directions
        cells.append(scores.argpartition(-k, axis=1)[:, -k:].flatten())
    return arrays.to_lists(np.concatenate(cells), np.arange(len(points) + 1) * k)


def _find_cell_candidates(members: pa.Table, n_chunks: int) -> pa.Table:
    """Split a shuffled cell into ``n_chunks`` chunks, and find each member's best match in each chunk."""
    nodes = members["node"].to_numpy()
    chunk_size = math.ceil(len(members) / n_chunks)
    points = to_matrix(members["vector"]).astype(np.float64)
    candidates = np.pad(points, ((0, n_chunks * chunk_size - len(nodes)), (0, 0))).T
    matches = []
    for start in range(0, len(nodes), _POOL_BATCH_SIZE):
        scores = points[start : start + _POOL_BATCH_SIZE] @ candidates
        scores[:, len(nodes) :] = -np.inf
        np.fill_diagonal(scores[:, start:], -np.inf)
        best_idx = (
            scores.reshape(-1, n_chunks, chunk_size).argmax(axis=2)
            + np.arange(n_chunks) * chunk_size
        )
        matches.append((best_idx, np.take_along_axis(scores, best_idx, axis=1)))
    best_idx, scores = map(np.concatenate, zip(*matches))
    is_valid = scores > -np.inf
    offsets = arrays.lengths_to_offsets(is_valid.sum(axis=1))
    columns = (
        arrays.to_lists(values, offsets)
        for values in (nodes[best_idx[is_valid]], scores[is_valid])
    )
    return pa.table([nodes, *columns], ["node", "neighbours", "scores"])


def _run_nn_descent(
    vectors: DataFrame,
    n_nodes: int,
    degree: int,
    n_partitions: int,
    tolerance: float,
    seed: int,
) -> DataFrame:
    table = _init_neighbour_lists(vectors, n_nodes, degree, n_partitions, seed)
    padded = F.concat("neighbours", sample_nodes(F.col("node"), degree, n_nodes, seed))
    padded_if_short = F.when(F.size("neighbours") < degree, F.slice(padded, 1, degree))
    knn_df = table.rows.withColumn(
        "neighbours", F.coalesce(padded_if_short, "neighbours")
    )
    # The reachable hop distance doubles with each iteration, so cap iterations at about log2(n_nodes).
    for iteration in range(max(n_nodes.bit_length(), 1)):
        proposals = _generate_proposals(
            knn_df, vectors, degree, n_partitions, F.lit(seed + iteration)
        )
        previous = table
        table = ScratchTable(
            _merge_proposals(knn_df, proposals, degree, n_partitions), "neighbours"
        )
        knn_df = table.rows
        previous.drop()
        ((n_updates,),) = knn_df.select(F.sum("renewed")).fillna(0).collect()
        if n_updates <= tolerance * degree * n_nodes:
            break
    return knn_df


def _get_reverse_neighbours(
    edges: DataFrame, limit: int, order_by: Column
) -> DataFrame:
    """Return up to ``limit`` reverse neighbours per hub. The limit also applies before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("neighbours").orderBy(order_by, "node")
    )
    top_edges = edges.withColumn("place", row_number).filter(F.col("place") <= limit)
    return top_edges.select(
        F.col("neighbours").alias("hub"), F.col("node").alias("member")
    )


def _generate_proposals(
    knn_df: DataFrame, vectors: DataFrame, degree: int, n_partitions: int, salt: Column
) -> DataFrame:
    """Join each hub's candidate pool to its vectors, and propose each member's best matches in the pool."""
    edges = knn_df.select("node", F.explode("neighbours").alias("neighbours"))
    forward_members = F.explode(F.array_append("neighbours", F.col("node"))).alias(
        "member"
    )
    pools = knn_df.select(F.col("node").alias("hub"), forward_members)
    pools = pools.union(
        _get_reverse_neighbours(edges, degree, F.xxhash64("node", "neighbours", salt))
    )
    task_bucket = F.floor(F.col("hub") % n_partitions / _TASKS_PER_ROW)
    members = (
        pools.groupBy(F.col("member").alias("node"), task_bucket)
        .agg(F.collect_list("hub").alias("hubs"))
        .join(
            vectors.join(knn_df.select("node", _score_threshold(degree)), "node"),
            "node",
        )
        .select("node", "vector", "floor", "hubs")
    )

    def route_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NODE_BATCH_SIZE):
                yield from _route_to_hubs(
                    batch.slice(start, _NODE_BATCH_SIZE), n_partitions
                ).to_batches()

    def propose_neighbours(bundles: pa.Table) -> pa.Table:
        proposals = _local_join(deserialise_bundles(bundles).sort_by("node"), degree)
        return serialise_bundles(proposals, proposals["node"].to_numpy() % n_partitions)

    routed = members.mapInArrow(route_members, BUNDLE_SCHEMA)
    return corpus.group_by_partition(routed, n_partitions).applyInArrow(
        propose_neighbours, BUNDLE_SCHEMA
    )


def _route_to_hubs(members: pa.RecordBatch, n_partitions: int) -> pa.Table:
    """Replicate each member once to every partition that holds one of its pools."""
    hubs, offsets = arrays.from_lists(members["hubs"])
    member_idx = arrays.parent_indices(np.diff(offsets))
    hubs = hubs[arrays.stable_argsort(member_idx, hubs % n_partitions)]
    offsets = arrays.run_offsets(member_idx, hubs % n_partitions)
    replicas = pa.table(members.drop_columns("hubs").take(member_idx[offsets[:-1]]))
    replicas = replicas.append_column("hubs", arrays.to_lists(hubs, offsets))
    return serialise_bundles(replicas, hubs[offsets[:-1]] % n_partitions)


def _local_join(members: pa.Table, degree: int) -> pa.Table:
    hubs, offsets = arrays.from_lists(members["hubs"])
    member_idx = arrays.parent_indices(np.diff(offsets))
    unique_idx, _ = arrays.distinct(hubs, member_idx)
    pool_sizes = np.diff(arrays.run_offsets(hubs[unique_idx]))
    width = max(pool_sizes.max(), _PROPOSALS_PER_POOL)
    pools = np.full((len(pool_sizes), width), -1)
    pools[arrays.parent_indices(pool_sizes), arrays.concat_ranges(0, pool_sizes)] = (
        member_idx[unique_idx]
    )

    vectors = to_matrix(members["vector"])
    thresholds = members["floor"].to_numpy()
    matches = []
    for start in range(0, len(pools), _POOL_BATCH_SIZE):
        batch = pools[start : start + _POOL_BATCH_SIZE]
        points = vectors[batch].astype(np.float64)
        scores = points @ np.ascontiguousarray(points.transpose(0, 2, 1))
        pair_mask = (
            (batch >= 0)[:, :, None]
            & (batch >= 0)[:, None, :]
            & ~np.eye(width, dtype=bool)
        )
        scores = np.where(pair_mask, scores, -np.inf).reshape(-1, width)
        query_idx = np.arange(len(scores))
        for _ in range(_PROPOSALS_PER_POOL):
            best_idx = scores.argmax(axis=1)
            best_scores = scores[query_idx, best_idx]
            hits = np.flatnonzero(best_scores > thresholds[batch.ravel()])
            matches.append(
                (
                    batch.ravel()[hits],
                    batch[hits // width, best_idx[hits]],
                    best_scores[hits],
                )
            )
            scores[query_idx, best_idx] = -np.inf

    query_idx, candidate_idx, scores = map(np.concatenate, zip(*matches))
    top_idx = top_k_per_group(query_idx, candidate_idx, scores, degree)
    nodes = members["node"].to_numpy()
    offsets = arrays.run_offsets(query_idx[top_idx])
    return pa.table(
        {
            "node": nodes[query_idx[top_idx[offsets[:-1]]]],
            "neighbours": arrays.to_lists(nodes[candidate_idx[top_idx]], offsets),
            "scores": arrays.to_lists(scores[top_idx], offsets),
        }
    )


def _merge_proposals(
    knn_df: DataFrame, proposals: DataFrame, degree: int, n_partitions: int
) -> DataFrame:
    def merge_partition(current: pa.Table, incoming: pa.Table) -> pa.Table:
        current, incoming = current.sort_by("node"), (
            deserialise_bundles(incoming) if len(incoming) else current[:0]
        )
        columns, source_idx, offsets = merge_neighbour_lists(
            current, incoming, "node", degree
        )
        n_current = len(arrays.whole(current["scores"]).flatten())
        return pa.table(
            {**columns, "renewed": arrays.sums(source_idx >= n_current, offsets)}
        )

    # Drop the random nodes that pad short lists: they have no scores, and proposals replace them.
    scored = F.slice("neighbours", 1, F.size("scores")).alias("neighbours")
    groups = corpus.group_by_partition(
        knn_df.select("node", scored, "scores"),
        n_partitions,
        F.col("node") % n_partitions,
    )
    groups = groups.cogroup(corpus.group_by_partition(proposals, n_partitions))
    return groups.applyInArrow(
        merge_partition, f"{_NEIGHBOUR_LIST_SCHEMA}, renewed long"
    )
