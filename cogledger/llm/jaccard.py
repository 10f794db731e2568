"""Exact Jaccard similarity join with adaptive prefix filtering, returning pairs or groups.

Under a global shingle order, two sets that overlap in k shingles share at least m of their first
``size - k + m``. Each document extends its prefix for the m with the lowest estimated cost, and a
pair needs as many prefix matches as the smaller of its two m values before it is fully verified.
The larger set of a pair *probes*, and the smaller is *indexed*, which needs only a shorter prefix.

Grouping needs only connectivity, so pairs within a known component are skipped. Long posting lists
are first compared against one pivot each, which merges a large group of near-duplicates at linear
cost. All remaining cross-component pairs are then checked, so no link between groups is missed.
"""

import itertools
import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus
from cogledger.llm.components import ConnectedComponents
from cogledger.llm.shingles import shingle_sets
from cogledger.operators.sizing import (
    lookup,
    checkpoint_with_size,
    checkpoint_rows,
    salted_join,
    repartition_fixed,
)
from cogledger.sources.scratch import ScratchTable

# A posting list is long (``crowded``) if it would generate more than this many pairs per posting.
_LONG_LIST_THRESHOLD = 8

# Pivot rounds continue while each round leaves at most this fraction of the long-list pairs.
_MIN_PROGRESS_RATIO = 0.5

_TILE_SIDE = 1000
_SHINGLES_PER_TASK = 4_000_000


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = corpus.BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's smallest id.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``threshold``. Words are split on ASCII whitespace, and A-Z is lowercased. Texts are not
    truncated, and shingles are compared by 64-bit hash. A text shorter than one shingle forms a
    single shingle; a null or blank text has none and is never linked. Rows with a null id are
    dropped, duplicate ids are deduplicated by keeping the greatest text, other columns are
    ignored, and empty input produces no rows.
    """
    min_similarity = _as_fraction(threshold)
    sets = shingle_sets(
        corpus.get_unique_texts(documents), shingle_words, min_similarity, block_bytes
    )
    joinable = _get_joinable_sets(sets)
    components = _find_components(joinable.filter("doc_id = first_id"), min_similarity)

    labelled = components.label(
        joinable.select("doc_id", "first_id"), "first_id", "component_id"
    )
    return sets.join(labelled, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


class SimilarityJoin(NamedTuple):
    """A full join result. Documents with identical sets form a class, keyed by its smallest id.

    ``members`` has one row per ``doc_id`` with its ``n_shingles``, ``class_id`` and ``n_links``,
    the number of other documents it is linked to. ``pairs`` has one row per linked pair of classes:
    ``class_id``, the greater ``other_class_id`` and their exact ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def similar_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = corpus.BLOCK_BYTES,
) -> SimilarityJoin:
    """Return all similar pairs, with links and edge cases as in ``find_near_duplicate_groups``.

    Exact duplicates cost one row each, but n distinct, mutually similar texts produce n^2 / 2
    pairs. If only the groups are needed, ``find_near_duplicate_groups`` avoids that cost.
    """
    min_similarity = _as_fraction(threshold)
    sets = shingle_sets(
        corpus.get_unique_texts(documents), shingle_words, min_similarity, block_bytes
    )
    joinable = _get_joinable_sets(sets)
    representatives = joinable.filter("doc_id = first_id")
    active = _get_active_postings(
        ScratchTable(
            _build_prefix_postings(representatives, min_similarity), "postings"
        ),
        ConnectedComponents(),
    )
    with active.postings as postings:
        links = _find_verified_links(
            _pair_across_components(postings), representatives, min_similarity
        ).select(
            F.least("one", "other").alias("class_id"),
            F.greatest("one", "other").alias("other_class_id"),
            "similarity",
        )
        pairs = ScratchTable(links, "similar-pairs").rows

    classes = joinable.select("doc_id", F.col("first_id").alias("class_id"))
    link_counts = lookup(
        classes, _count_links(classes, pairs), ["class_id"], spread_by=["doc_id"]
    )
    members = sets.join(link_counts, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return SimilarityJoin(members, pairs)


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _get_joinable_sets(sets: DataFrame) -> DataFrame:
    """Return the sets that could have a match. Identical sets are represented by ``first_id``."""
    joinable = sets.filter("n_shared > 0")
    representatives = joinable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return lookup(joinable, representatives, ["digest"], spread_by=["doc_id"])


def _count_links(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each class's links per document: its other members plus those of all paired classes."""
    class_sizes = checkpoint_with_size(classes.groupBy("class_id").count())
    edges = pairs.select(F.col("other_class_id").alias("partner"), "class_id")
    symmetric_edges = edges.union(edges.select("class_id", "partner"))
    linked_sizes = lookup(
        symmetric_edges, class_sizes, ["class_id"], spread_by=["partner"]
    )
    linked_sizes = class_sizes.rows.union(linked_sizes.select("partner", "count"))
    return linked_sizes.groupBy("class_id").agg((F.sum("count") - 1).alias("n_links"))


class _ActivePostings(NamedTuple):
    """Postings from lists that span multiple components, and the pair count of the long lists."""

    postings: ScratchTable
    crowded_pairs: float


def _find_components(sets: DataFrame, threshold: Fraction) -> ConnectedComponents:
    components = ConnectedComponents()
    prev_pair_count = math.inf
    active = _get_active_postings(
        ScratchTable(_build_prefix_postings(sets, threshold), "postings"), components
    )
    for attempt in itertools.count():
        if not 0 < active.crowded_pairs <= _MIN_PROGRESS_RATIO * prev_pair_count:
            break
        components.link(
            _find_verified_links(
                _pair_with_pivots(active.postings.rows, attempt), sets, threshold
            )
        )
        prev_pair_count = active.crowded_pairs
        active = _get_active_postings(active.postings, components)
    with active.postings as postings:
        components.link(
            _find_verified_links(_pair_across_components(postings), sets, threshold)
        )
    return components


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per prefix shingle; ``rest`` is the suffix length from that shingle."""
    size, n_shared = F.col("size"), F.col("n_shared")
    probe_length = n_shared - _ceil_share(size, threshold) + F.col("matches")
    # The smaller set of a pair needs at least the overlap required with a set of its own size.
    slack = n_shared - _ceil_share(2 * size, threshold / (1 + threshold))
    index_length = F.when(slack >= 0, slack + F.col("matches")).otherwise(0)
    prefix = F.slice("shared", 1, F.greatest(probe_length, index_length).cast("int"))
    suffix_length = (n_shared - F.col("at")).alias("rest")
    return sets.select("*", F.posexplode(prefix).alias("at", "shingle")).select(
        "shingle",
        "doc_id",
        "size",
        suffix_length,
        "matches",
        "popularity",
        (F.col("at") < probe_length).alias("probes"),
        (F.col("at") < index_length).alias("indexed"),
    )


def _get_active_postings(
    table: ScratchTable, components: ConnectedComponents
) -> _ActivePostings:
    """Keep postings that can still link, flagging those ``outside`` their list's top component."""
    with table as postings:
        postings = components.label(
            postings.drop("outside", "crowded"), "doc_id", "component"
        )
        component_counts = postings.groupBy("shingle", "component").agg(
            F.count("*").alias("n"),
            F.count_if("probes").cast("double").alias("probes"),
            F.count_if("indexed").cast("double").alias("indexed"),
        )
        n_pairs = F.sum("probes") * F.sum("indexed") - F.sum(
            F.col("probes") * F.col("indexed")
        )
        list_stats = component_counts.groupBy("shingle").agg(
            F.max_by("component", "n").alias("majority"),
            n_pairs.alias("pairs"),
            (n_pairs > _LONG_LIST_THRESHOLD * F.sum("n")).alias("crowded"),
            ((F.count("*") > 1) & (F.sum("probes") * F.sum("indexed") > 0)).alias(
                "is_open"
            ),
        )
        with ScratchTable(list_stats.filter("is_open"), "posting-lists") as list_stats:
            ((long_list_pairs,),) = (
                list_stats.filter("crowded").select(F.sum("pairs")).fillna(0).collect()
            )
            list_stats = list_stats.select("shingle", "majority", "crowded")
            flagged = salted_join(
                postings, list_stats, ["shingle"], spread_by=["doc_id"]
            )
            flagged = flagged.withColumn(
                "outside", F.col("component") != F.col("majority")
            )
            return _ActivePostings(
                ScratchTable(flagged.drop("majority"), "postings"), long_list_pairs
            )


def _pair_with_pivots(postings: DataFrame, attempt: int) -> DataFrame:
    """Pair every posting in a long list with that list's pivot.

    The first attempt picks the member with the highest ``popularity``. Later attempts pick a random
    member outside the list's largest component.
    """
    long_list_postings = postings.filter("crowded")
    tiebreaker = F.xxhash64("doc_id", F.lit(attempt))
    priority = F.struct(
        F.col("outside") if attempt else F.col("popularity"), tiebreaker
    )
    pivots = long_list_postings.groupBy("shingle").agg(
        F.max_by(_posting_struct(), priority).alias("leader")
    )
    members = long_list_postings.select(
        "shingle", "doc_id", _posting_struct().alias("member")
    )
    return salted_join(members, pivots, ["shingle"], spread_by=["doc_id"]).select(
        F.greatest("leader", "member").alias("probe"),
        F.least("leader", "member").alias("other"),
    )


def _pair_across_components(postings: DataFrame) -> DataFrame:
    """Pair each list's probe and indexed postings, unless both are in its largest component.

    To limit skew, the pairs of a large list are split into square tiles that go to different tasks.
    """
    tiles_per_side = F.ceil(F.count("*") / _TILE_SIDE).alias("sides")
    tiled_lists = postings.groupBy("shingle").agg(tiles_per_side).filter("sides > 1")
    postings = lookup(postings, tiled_lists, ["shingle"], "left", spread_by=["doc_id"])
    tiles_per_side = F.coalesce("sides", F.lit(1))
    salt = F.pmod(F.xxhash64("doc_id"), tiles_per_side)
    all_salts = F.explode(F.sequence(F.lit(0), tiles_per_side - 1))

    probes = postings.filter("probes").withColumns({"row": salt, "column": all_salts})
    indexed = postings.filter("indexed").withColumns({"row": all_salts, "column": salt})
    probe_outside_flags = F.array_distinct(F.array(F.lit(True), ~F.col("outside")))
    indexed = indexed.withColumn("outside", F.explode(probe_outside_flags))
    join_keys = ["shingle", "row", "column", "outside"]
    probes = repartition_fixed(
        probes.select(*join_keys, _posting_struct().alias("probe")), *join_keys
    )
    return probes.join(
        repartition_fixed(
            indexed.select(*join_keys, _posting_struct().alias("other")), *join_keys
        ),
        join_keys,
    )


def _find_verified_links(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count prefix matches per document pair, and verify the pairs that have enough of them."""
    probe, other = F.col("probe"), F.col("other")
    min_overlap = _ceil_share(
        probe["size"] + other["size"], threshold / (1 + threshold)
    )
    min_matches = F.least(probe["matches"], other["matches"])
    in_prefixes = F.least(probe["rest"], other["rest"]) + min_matches > min_overlap
    is_cross_component = probe["component"] != other["component"]
    excess_matches = (F.count("*") - F.max(min_matches)).alias("spare")
    candidates = checkpoint_rows(
        pairs.filter(
            is_cross_component
            & (probe > other)
            & (other["size"] >= min_overlap)
            & in_prefixes
        )
        .groupBy(probe["doc_id"].alias("one"), other["doc_id"].alias("other"))
        .agg(F.max(min_overlap).alias("overlap"), excess_matches)
        .filter("spare >= 0")
        .drop("spare")
    )
    # Send each set to a task only once, however many of the task's pairs reference it.
    ((total_overlap,),) = candidates.select(F.sum("overlap")).fillna(0).collect()
    n_partitions = corpus.choose_partition_count(
        sets.sparkSession, 2 * total_overlap, _SHINGLES_PER_TASK
    )
    candidates = candidates.withColumn(
        "part", F.pmod(F.xxhash64("one", "other"), F.lit(n_partitions))
    )
    required_sets = candidates.select(
        "part", F.explode(F.array("one", "other")).alias("doc_id")
    )
    required_sets = required_sets.distinct().join(
        sets.select("doc_id", "size", "shared"), "doc_id"
    )
    groups = corpus.group_by_partition(candidates, n_partitions).cogroup(
        corpus.group_by_partition(required_sets, n_partitions)
    )
    return groups.applyInArrow(
        _verify_candidates, "one long, other long, similarity double"
    )


def _verify_candidates(candidates: pa.Table, sets: pa.Table) -> pa.Table:
    sets = sets.sort_by("doc_id")
    shingles, offsets = arrays.from_lists(sets["shared"])
    shared = np.split(shingles, offsets[1:-1])
    sizes = sets["size"].to_numpy()
    left_idx, right_idx = (
        np.searchsorted(sets["doc_id"], candidates[column])
        for column in ("one", "other")
    )
    overlaps = np.zeros(len(candidates), np.int64)
    for i, (left, right) in enumerate(zip(left_idx, right_idx)):
        overlaps[i] = len(
            np.intersect1d(shared[left], shared[right], assume_unique=True)
        )
    similarity = pa.array(overlaps / (sizes[left_idx] + sizes[right_idx] - overlaps))
    pairs = candidates.select(["one", "other"]).append_column("similarity", similarity)
    return pairs.filter(overlaps >= candidates["overlap"].to_numpy())


def _posting_struct() -> Column:
    """Return a posting as a struct that sorts by set size, then by id."""
    return F.struct("size", "doc_id", "rest", "matches", "component")


def _ceil_share(size: Column, ratio: Fraction) -> Column:
    """Return ``ceil(size * ratio)`` using exact integer arithmetic."""
    dividend = size * ratio.numerator + ratio.denominator - 1
    return F.call_function("div", dividend, F.lit(ratio.denominator))
