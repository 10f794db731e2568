"""Greedy beam search over a neighbour graph, with all queries advancing in lockstep.

Each query keeps a beam of the best nodes seen so far. At each step it sends its frontier, the best
unexpanded nodes, to the graph shards. A shard holds a subset of the nodes and their incoming edges,
and returns the candidates that would improve the beam. A query has converged once every node in
its beam has been expanded.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus
from cogledger.llm.neighbour_graph import (
    BUNDLE_SCHEMA,
    NeighbourGraph,
    serialise_bundles,
    to_matrix,
    merge_neighbour_lists,
    sample_nodes,
    deserialise_bundles,
    filter_valid_vectors,
)
from cogledger.operators.sizing import lookup, checkpoint_with_size
from cogledger.sources.scratch import ScratchTable

_STEPS_PER_BEAM = 2
_NODES_PER_SHARD = 2**16
_COMPONENTS_PER_SHARD = 2**22
_LINKS_PER_SHARD = 5_000_000
_QUERY_BYTES_PER_TASK = 2**26
_BEAM_NODES_PER_TASK = 500_000
_EXPANSION_BATCH_SIZE = 2**13
_RECALL_SAMPLE_SIZE = 128

# Lists are serialised as binary, which Spark copies in bulk instead of element by element.
_CANDIDATE_SCHEMA = "query_id long, neighbours binary, scores binary"


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 192,
    min_recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each query by inner product, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``,
    with ties broken by the smaller id. Queries have the same schema as the graph's rows; invalid
    ones (see ``filter_valid_vectors``) and empty tables produce no rows. Recall is measured against
    brute force on a sample of 128 queries, and the beam width is doubled until recall reaches
    ``min_recall``.
    """
    queries, _ = filter_valid_vectors(queries, graph.dimensions)
    beam = max(beam, 2 * k)
    n_queries = queries.count()
    beams = queries.select(
        F.col("vec_id").alias("query_id"),
        F.array().cast("array<long>").alias("neighbours"),
        F.array().cast("array<double>").alias("scores"),
        F.array().cast("array<boolean>").alias("followed"),
        sample_nodes(F.col("vec_id"), beam // _STEPS_PER_BEAM, graph.size, seed).alias(
            "frontier"
        ),
        F.lit(-math.inf).alias("floor"),
        "vector",
    )
    if not n_queries or not graph.size:
        return _rank_results(graph, beams, k)
    id_dtype = np.min_scalar_type(graph.size)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _pack_lists(pa.table(batch), id_dtype).to_batches()

    shards = _shard_graph(graph, id_dtype)
    beams = beams.mapInArrow(pack_batches, _beam_schema(beams))
    with shards.table:
        while True:
            beams = _BeamSearch(shards, n_queries, beam, 2 * k).to_rest(beams)
            top_nodes = _get_top_nodes(beams, 2 * k, id_dtype)
            if (
                beam >= graph.size
                or _estimate_recall(graph, top_nodes, k + 1) >= min_recall
            ):
                return _rank_results(graph, top_nodes, k)
            reset_columns = {"frontier": F.col("neighbours"), "floor": F.lit(-math.inf)}
            beam, beams = 2 * beam, beams.withColumns(reset_columns)


class _ShardedGraph(NamedTuple):
    """A graph as ``count`` shards over ``parts`` node partitions, with node id dtype ``ids``."""

    table: ScratchTable
    count: int
    parts: int
    dimensions: int
    ids: np.dtype


def _shard_graph(graph: NeighbourGraph, ids: np.dtype) -> _ShardedGraph:
    """Shard the graph, splitting a skewed partition's incoming edges across several replicas."""
    spark = graph.nodes.sparkSession
    nodes_per_shard = min(
        _NODES_PER_SHARD, math.ceil(_COMPONENTS_PER_SHARD / graph.dimensions)
    )
    n_partitions = min(
        corpus.choose_partition_count(spark, graph.size, nodes_per_shard), graph.size
    )
    partition_id = (F.col("node") % n_partitions).alias("part")
    edge_counts = (
        graph.nodes.select(F.explode("links").alias("node"))
        .groupBy(partition_id)
        .count()
    )
    replica_counts = -(
        -edge_counts.toArrow().sort_by("part")["count"].to_numpy() // _LINKS_PER_SHARD
    )
    shard_offsets = arrays.lengths_to_offsets(replica_counts)
    n_shards = int(replica_counts.sum())

    def route_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            targets, offsets = arrays.from_lists(batch["links"])
            sources = batch["node"].to_numpy().repeat(np.diff(offsets))
            target_partitions = targets % n_partitions
            rows = pa.table(
                {
                    "source": sources.astype(ids),
                    "place": (targets // n_partitions).astype(ids),
                }
            )
            replica = (
                arrays.mix64(sources).view(np.int64) % replica_counts[target_partitions]
            )
            yield from serialise_bundles(
                rows, shard_offsets[target_partitions] + replica
            ).to_batches()

    def assemble_shard(nodes: pa.Table, bundles: pa.Table) -> pa.Table:
        if not len(bundles):
            return pa.schema({"part": pa.int64(), "rows": pa.binary()}).empty_table()
        shard = _build_shard(nodes.sort_by("node"), deserialise_bundles(bundles))
        return serialise_bundles(shard, np.array([nodes["part"][0].as_py()]))

    shard_map = pa.table(
        {"part": arrays.parent_indices(replica_counts), "shard": np.arange(n_shards)}
    )
    shard_map = checkpoint_with_size(spark.createDataFrame(shard_map)).join_side()
    nodes = graph.nodes.select("node", "vector", partition_id).join(shard_map, "part")
    edges = graph.nodes.select("node", "links").mapInArrow(route_edges, BUNDLE_SCHEMA)
    groups = corpus.group_by_partition(nodes, n_shards, F.col("shard")).cogroup(
        corpus.group_by_partition(edges, n_shards)
    )
    table = ScratchTable(groups.applyInArrow(assemble_shard, BUNDLE_SCHEMA), "shards")
    return _ShardedGraph(table, n_shards, n_partitions, graph.dimensions, ids)


def _build_shard(nodes: pa.Table, edges: pa.Table) -> pa.Table:
    """Build a one-row shard: nodes, vectors and a CSR map from sources to local target indices."""
    sources = edges["source"].to_numpy()
    order = arrays.stable_argsort(sources)
    starts = arrays.run_offsets(sources[order])
    columns = {
        "nodes": nodes["node"].to_numpy(),
        "vectors": to_matrix(nodes["vector"]).ravel(),
        "sources": sources[order[starts[:-1]]],
        "starts": starts.astype(np.int32),
        "places": edges["place"]
        .to_numpy()[order]
        .astype(np.min_scalar_type(len(nodes) - 1)),
    }
    return pa.table({name: arrays.to_lists(values) for name, values in columns.items()})


class _BeamSearch:
    """A search at a fixed beam width. Shards stay cached in place and only queries are shuffled.

    Large query sets are split across several replicas of the shards. Each shard's candidate limit
    per query is twice its share of the beam, but at least ``wanted``, so no top result is lost.
    """

    def __init__(self, shards: _ShardedGraph, n_queries: int, beam: int, wanted: int):
        self.shards, self.beam = shards, beam
        self.share = min(beam, max(math.ceil(2 * beam / shards.parts), wanted))
        query_bytes = 2 * beam + 12 * self.share + 4 * shards.dimensions
        self.copies = math.ceil(n_queries * query_bytes / _QUERY_BYTES_PER_TASK)
        replica = F.explode(F.sequence(F.lit(0), F.lit(self.copies - 1)))
        partition_id = (
            (F.col("copy") * shards.count + F.col("part")).cast("int").alias("part")
        )
        replicated = shards.table.rows.withColumn("copy", replica).select(
            partition_id, "rows"
        )
        self.stored = replicated.repartitionById(self.copies * shards.count, "part")

    def to_rest(self, beams: DataFrame) -> DataFrame:
        is_active = F.length("frontier") > 0
        n_active = beams.count()
        tables = []
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        self.stored.persist().count()
        try:
            stale_table = None
            while n_active:
                table = ScratchTable(self._step(beams, n_active), "beams")
                if stale_table:
                    stale_table.drop()
                beams, prev_n_active = table.rows.filter(is_active), n_active
                n_active = beams.count()
                stale_table = table if n_active == prev_n_active else None
                if not stale_table:
                    tables.append(table)
        finally:
            self.stored.unpersist()
        converged = reduce(
            DataFrame.union, (table.rows.filter(~is_active) for table in tables)
        )
        result = ScratchTable(converged, "beams")
        for table in tables:
            table.drop()
        return result.rows

    def _step(self, beams: DataFrame, n_queries: int) -> DataFrame:
        beam = self.beam
        max_candidates = self.share
        n_shards = self.shards.count
        id_dtype = self.shards.ids

        def score_candidates(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(requests) or not len(shard):
                fields = {
                    "query_id": pa.int64(),
                    "neighbours": pa.binary(),
                    "scores": pa.binary(),
                }
                return pa.schema(fields).empty_table()
            return _pack_lists(
                _expand_frontiers(
                    _unpack_lists(requests, id_dtype),
                    deserialise_bundles(shard),
                    max_candidates,
                ),
                id_dtype,
            )

        def update_beams(current: pa.Table, candidates: pa.Table) -> pa.Table:
            current = _unpack_lists(current.sort_by("query_id"), id_dtype)
            candidates = (
                _unpack_lists(candidates, id_dtype) if len(candidates) else current[:0]
            )
            return _pack_lists(_advance_beams(current, candidates, beam), id_dtype)

        first_shard = F.pmod(F.xxhash64("query_id"), F.lit(self.copies)) * n_shards
        shard_ids = F.explode(
            F.sequence(first_shard, first_shard + n_shards - 1)
        ).alias("part")
        requests = beams.select("query_id", "vector", "floor", "frontier", shard_ids)
        candidates = (
            corpus.group_by_partition(requests, self.copies * n_shards)
            .cogroup(self.stored.groupBy("part"))
            .applyInArrow(score_candidates, _CANDIDATE_SCHEMA)
        )
        n_partitions = corpus.choose_partition_count(
            beams.sparkSession, n_queries * beam, _BEAM_NODES_PER_TASK
        )
        partition_id = F.pmod(F.xxhash64("query_id"), F.lit(n_partitions))
        return (
            corpus.group_by_partition(
                beams.drop("frontier"), n_partitions, partition_id
            )
            .cogroup(corpus.group_by_partition(candidates, n_partitions, partition_id))
            .applyInArrow(update_beams, _beam_schema(beams))
        )


def _beam_schema(beams: DataFrame) -> str:
    vector_type = dict(beams.dtypes)["vector"]
    return f"{_CANDIDATE_SCHEMA}, followed binary, frontier binary, floor double, vector {vector_type}"


def _get_list_columns(rows: pa.Table, ids: np.dtype) -> list[tuple[int, str, np.dtype]]:
    dtypes = {
        "neighbours": ids,
        "scores": np.float64,
        "followed": bool,
        "frontier": ids,
    }
    indexed_names = enumerate(rows.column_names)
    return [
        (i, name, np.dtype(dtypes[name])) for i, name in indexed_names if name in dtypes
    ]


def _pack_lists(rows: pa.Table, ids: np.dtype) -> pa.Table:
    for i, name, dtype in _get_list_columns(rows, ids):
        values, offsets = arrays.from_lists(rows[name])
        data = values.astype(dtype).view(np.uint8)
        rows = rows.set_column(
            i, name, arrays.to_binary(data, offsets * dtype.itemsize)
        )
    return rows


def _unpack_lists(rows: pa.Table, ids: np.dtype) -> pa.Table:
    for i, name, dtype in _get_list_columns(rows, ids):
        data, offsets = arrays.from_binary(rows[name])
        rows = rows.set_column(
            i, name, arrays.to_lists(data.view(dtype), offsets // dtype.itemsize)
        )
    return rows


def _get_top_nodes(beams: DataFrame, count: int, ids: np.dtype) -> DataFrame:
    """Return the top ``count`` entries of each beam as ``neighbours`` and ``scores`` arrays."""

    def truncate_beams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query_ids, vectors, nodes, scores = _unpack_lists(
                pa.table(batch), ids
            ).columns
            nodes = pc.list_slice(nodes, 0, count).cast(pa.list_(pa.int64()))
            columns = [query_ids, vectors, nodes, pc.list_slice(scores, 0, count)]
            yield from pa.table(columns, batch.column_names).to_batches()

    vector_field = f"vector {dict(beams.dtypes)['vector']}"
    return beams.select("query_id", "vector", "neighbours", "scores").mapInArrow(
        truncate_beams,
        f"query_id long, {vector_field}, neighbours array<long>, scores array<double>",
    )


def _expand_frontiers(
    requests: pa.Table, shard: pa.Table, max_candidates: int
) -> pa.Table:
    """Return each frontier's top ``max_candidates`` neighbours in a shard that beat ``floor``."""
    nodes, vectors, sources, starts, targets = (
        arrays.from_lists(c)[0] for c in shard.columns
    )
    vectors = vectors.reshape(len(nodes), -1)
    node_bits = len(nodes).bit_length()
    frontiers, offsets = arrays.from_lists(requests["frontier"])
    queries = to_matrix(requests["vector"])
    score_cutoffs = requests["floor"].to_numpy()
    lengths, results = np.diff(offsets), []
    for batch in arrays.lots(lengths, _EXPANSION_BATCH_SIZE):
        frontier_nodes = frontiers[offsets[batch.start] : offsets[batch.stop]]
        source_idx = np.searchsorted(sources[:-1], frontier_nodes)
        degrees = np.where(
            sources[source_idx] == frontier_nodes,
            starts[source_idx + 1] - starts[source_idx],
            0,
        )
        candidates = (arrays.parent_indices(lengths[batch]) << node_bits).repeat(
            degrees
        )
        candidates |= targets[arrays.concat_ranges(starts[source_idx], degrees)]
        candidates.sort()
        candidates = candidates[arrays.changes(candidates)]
        query_idx = candidates >> node_bits
        candidates = candidates & (1 << node_bits) - 1

        bounds = np.searchsorted(query_idx, np.arange(len(lengths[batch]) + 1))
        scores = np.empty(len(candidates))
        for query, (start, end) in zip(
            queries[batch].astype(np.float64), pairwise(bounds.tolist())
        ):
            scores[start:end] = vectors.take(candidates[start:end], axis=0).dot(query)
        selected = scores > score_cutoffs[batch][query_idx]
        for row in np.flatnonzero(arrays.sums(selected, bounds) > max_candidates):
            segment = slice(bounds[row], bounds[row + 1])
            selected[segment][
                (-scores[segment]).argpartition(max_candidates)[max_candidates:]
            ] = False
        selected = np.flatnonzero(selected)
        results.append(
            (query_idx[selected] + batch.start, candidates[selected], scores[selected])
        )

    query_idx, candidates, scores = map(np.concatenate, zip(*results))
    offsets = arrays.run_offsets(query_idx)
    return pa.table(
        {
            "query_id": requests["query_id"].take(query_idx[offsets[:-1]]),
            "neighbours": arrays.to_lists(nodes[candidates], offsets),
            "scores": arrays.to_lists(scores, offsets),
        }
    )


def _advance_beams(beams: pa.Table, candidates: pa.Table, beam: int) -> pa.Table:
    columns, source_idx, offsets = merge_neighbour_lists(
        beams, candidates, "query_id", beam
    )
    was_expanded, _ = arrays.from_lists(beams["followed"])
    expanded = np.append(was_expanded, False)[np.minimum(source_idx, len(was_expanded))]
    pending = np.flatnonzero(~expanded)
    n_pending = arrays.sums(~expanded, offsets)
    n_selected = np.minimum(n_pending, beam // _STEPS_PER_BEAM)
    selected = pending[
        arrays.concat_ranges(arrays.lengths_to_offsets(n_pending)[:-1], n_selected)
    ]
    expanded[selected] = True
    frontier = columns["neighbours"].values.take(selected)
    columns["followed"] = arrays.to_lists(expanded, offsets)
    columns["frontier"] = arrays.to_lists(
        frontier, arrays.lengths_to_offsets(n_selected)
    )
    score_cutoffs = np.full(len(beams), -np.inf)
    is_full = np.diff(offsets) == beam
    score_cutoffs[is_full] = columns["scores"].values.to_numpy()[
        offsets[1:][is_full] - 1
    ]
    return pa.table({**columns, "floor": score_cutoffs, "vector": beams["vector"]})


def _estimate_recall(graph: NeighbourGraph, beams: DataFrame, k: int) -> float:
    """Estimate recall@k as the fraction of sampled results outscored by fewer than k nodes."""
    sample = beams.orderBy(F.xxhash64("query_id")).limit(_RECALL_SAMPLE_SIZE)
    sample = sample.select("vector", F.slice("scores", 1, k).alias("scores")).toArrow()
    queries = to_matrix(sample["vector"]).astype(np.float64)
    top_scores = to_matrix(sample["scores"])
    thresholds = top_scores + 1e-9 * np.abs(top_scores)

    def count_higher_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_higher = np.zeros(top_scores.shape, np.int64)
        for batch in filter(len, batches):
            scores = queries @ to_matrix(batch["vector"]).T
            for rank, threshold in enumerate(thresholds.T):
                n_higher[:, rank] += np.count_nonzero(
                    scores > threshold[:, None], axis=1
                )
        yield pa.record_batch(
            {"find": np.arange(n_higher.size), "better": n_higher.ravel()}
        )

    counts = graph.nodes.select("vector").mapInArrow(
        count_higher_scores, "find long, better long"
    )
    counts = counts.groupBy("find").agg(F.sum("better").alias("better"))
    return counts.filter(F.col("better") < k).count() / top_scores.size


def _rank_results(graph: NeighbourGraph, beams: DataFrame, k: int) -> DataFrame:
    """Join the top nodes back to their rows and rank them by exact score.

    Among duplicate vectors, only the k + 1 smallest ids can reach the top k.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = graph.rows.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
    rows = rows.join(graph.nodes, "vector").select(
        "node", "vec_id", F.col("vector").alias("other")
    )
    top_nodes = F.explode(F.slice("neighbours", 1, 2 * k)).alias("node")
    candidates = lookup(
        beams.select("query_id", "vector", top_nodes),
        rows,
        ["node"],
        spread_by=["query_id"],
    )

    products = F.zip_with("vector", "other", lambda x, y: x.cast("double") * y)
    score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    scored = candidates.filter("vec_id <> query_id").select(
        "query_id", "vec_id", score.alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
