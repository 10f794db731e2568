import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from cogledger.llm import corpus, jaccard
from cogledger.llm.components import ConnectedComponents
from cogledger.llm.shingles import choose_match_counts
from tests.llm.support import (
    edge_case_rows,
    texts_by_id,
    documents,
    lower_words,
    random_words,
)
from tests.support import make_df, tuples


def reference_components(ids, edges):
    groups = {node: {node} for node in ids}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def reference_sets_and_pairs(rows, threshold, shingle_size):
    shingle_sets = {}
    for doc_id, text in sorted(texts_by_id(rows).items()):
        words = lower_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            tuple(words[i : i + shingle_size]) for i in starts
        )
    pairs = {
        (left_id, right_id): overlap / (len(a) + len(b) - overlap)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    }
    return shingle_sets, pairs


def brute_force_groups(rows, threshold, shingle_size):
    shingle_sets, pairs = reference_sets_and_pairs(rows, threshold, shingle_size)
    groups = reference_components(shingle_sets, pairs)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group) for doc_id, group in groups.items()
    )


def assert_similarity_join(result, rows, threshold, shingle_size):
    shingle_sets, pairs = reference_sets_and_pairs(rows, threshold, shingle_size)
    first_ids = {}
    degrees = Counter(itertools.chain(*pairs))
    class_ids = {
        doc_id: first_ids.setdefault(shingles, doc_id) if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }
    members = [
        (doc_id, len(shingles), class_ids[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert tuples(result.members) == members
    assert tuples(result.pairs) == [
        (left_id, right_id, similarity)
        for (left_id, right_id), similarity in pairs.items()
        if (class_ids[left_id], class_ids[right_id]) == (left_id, right_id)
    ]


def apply_random_edits(words, n_edits, rng):
    words = words[rng.randint(0, 4) :]
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["typo", "slip", str(rng.random())]
        )
    return words


def near_duplicate_rows():
    """Build test rows for near-duplicate detection.

    Covers one large cluster, small clusters, a transitive chain, pairs at and just below
    the similarity threshold, exact duplicates and edge cases.
    """
    rng = random.Random(0)
    chain_words = random_words(400, "drift")
    boundary_words = random_words(44, "tie")
    texts = [
        apply_random_edits(random_words(150, "crowd"), rng.randint(1, 5), rng)
        for _ in range(200)
    ]
    texts += [
        apply_random_edits(random_words(20 + i % 40 * 4, i % 40), i % 3, rng)
        for i in range(160)
    ]
    texts += [chain_words[start : start + 80] for start in range(0, 300, 10)]
    texts += [
        boundary_words,
        boundary_words[:34],
        random_words(44, "miss"),
        random_words(33, "miss"),
    ] + [random_words(30, "copy")] * 50
    rng.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts)), *edge_case_rows(1000)]
    rows.append((-5, rows[-4][1][:-9000].upper().replace("É", "é")))
    return rows


def dense_set_rows():
    rng = random.Random(1)
    texts = (
        rng.choices("abcdefghijklmnopqrstuv", k=rng.randint(1, 12)) for _ in range(200)
    )
    return list(enumerate(map(" ".join, texts)))


def test_groups_match_brute_force(spark):
    rows = near_duplicate_rows()
    result = jaccard.find_near_duplicate_groups(
        documents(spark, rows), block_bytes=40_000
    )
    assert tuples(result) == brute_force_groups(rows, 0.75, 5)


def test_dense_set_groups_with_tiling_and_salted_joins(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 20)
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_TASK", 100)
    monkeypatch.setattr(corpus, "_MOST_TASKS", 2)
    rows = dense_set_rows()
    result = jaccard.find_near_duplicate_groups(
        documents(spark, rows), 0.625, shingle_words=1
    )
    assert tuples(result) == brute_force_groups(rows, 0.625, 1)


def test_pairs_and_link_counts_match_brute_force(spark):
    rows = near_duplicate_rows()
    rows += [(2000 + doc_id, text) for doc_id, text in rows[:60]]
    assert_similarity_join(
        jaccard.similar_pairs(documents(spark, rows), block_bytes=40_000), rows, 0.75, 5
    )


def test_dense_set_pairs_with_tiling_and_salted_joins(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 20)
    rows = dense_set_rows()
    assert_similarity_join(
        jaccard.similar_pairs(documents(spark, rows), 0.5, shingle_words=1),
        rows,
        0.5,
        1,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_pairs(spark, rows):
    assert_similarity_join(jaccard.similar_pairs(documents(spark, rows)), rows, 0.75, 5)
    assert tuples(
        jaccard.find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows, 0.75, 5)


def test_prefix_is_extended_only_while_it_reduces_verifications():
    unique = [1] * 100
    rare = [9] * 100
    frequent = [9] * 17 + [10**6] * 83
    frequencies = np.array(unique + rare + frequent)
    offsets = np.arange(4) * 100
    assert choose_match_counts(frequencies, offsets, Fraction(3, 4)).tolist() == [
        1,
        8,
        3,
    ]


def test_connected_components_merge_incrementally(spark):
    path = random.Random(2).sample(range(24), 24)
    edges = [*zip(path, path[1:]), *((i, i + 1) for i in range(30, 39)), (45, 45)]
    components = ConnectedComponents()
    for batch in (edges[::2], edges[1::2]):
        components.link(make_df(spark, batch, "one bigint, other bigint"))
    labelled_df = components.label(spark.range(50), "id", "group")
    assert dict(tuples(labelled_df)) == reference_components(range(50), edges)
