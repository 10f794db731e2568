import random
import re

import pytest

from cogledger.llm import corpus
from cogledger.llm.repeats import (
    remove_spans,
    remove_repeated_substrings,
    repeated_spans,
)
from cogledger.llm.suffix_index import StoredSuffixIndex, SuffixIndex
from tests.llm.support import edge_case_rows, texts_by_id, documents, random_words


def reference_repeats(rows, length):
    seen, expected = set(), []
    for doc_id, text in sorted(texts_by_id(rows).items()):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected.append((doc_id, len(data), spans, remaining_bytes))
    return expected


def make_overlapping_texts(count):
    """Yield texts that mix random words, a shared line and variable-length slices of a common pool."""
    rng = random.Random(1)
    pool = " ".join(random_words(300, "pool"))
    for doc_id in range(count):
        starts = (rng.randrange(len(pool)) for _ in range(3))
        substrings = [pool[start : start + rng.randint(20, 260)] for start in starts]
        pieces = [*substrings, " ".join(random_words(12, doc_id)), pool[:60]]
        yield doc_id, "".join(rng.sample(pieces, len(pieces)))


def test_removal_matches_sliding_window_reference(spark):
    edge_cases = edge_case_rows(500)
    min_length_repeat = "".join(f"{number:04}" for number in range(25))
    rows = [
        *make_overlapping_texts(150),
        *edge_cases,
        (-3, "ab" * 400),
        (700, "Der " * 300 + "end"),
        (701, "x" * 100),
    ]
    rows += [
        (702, f"<{min_length_repeat}>"),
        (703, f"[{min_length_repeat}]"),
        (704, f"({min_length_repeat[1:]})"),
    ]
    rows.append((705, edge_cases[7][1][9:]))
    result = remove_repeated_substrings(documents(spark, rows))
    assert sorted(map(tuple, result.collect())) == reference_repeats(rows, 100)


def test_levels_merge_like_binary_counter_regardless_of_id_order(spark, tight_limits):
    rows = [
        (doc_id, text + " ".join(random_words(900, -doc_id - 1)))
        for doc_id, text in make_overlapping_texts(60)
    ]
    texts_df = corpus.get_unique_texts(documents(spark, rows))
    index = SuffixIndex(40, 5000)
    matches_df, level_counts = None, []
    for batch in range(4):
        batch_matches_df = index.add(texts_df.filter(f"doc_id % 4 = {batch}"))
        matches_df = (
            batch_matches_df
            if matches_df is None
            else matches_df.union(batch_matches_df)
        )
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1]
    result = remove_spans(texts_df, repeated_spans(texts_df, matches_df, 40))
    assert sorted(map(tuple, result.collect())) == reference_repeats(rows, 40)


def test_stored_index_matches_each_batch_against_previous_runs(spark, tmp_path):
    rows = [
        (doc_id, text + " ".join(random_words(900, -doc_id - 1)))
        for doc_id, text in make_overlapping_texts(45)
    ]
    texts_df = corpus.get_unique_texts(documents(spark, rows))
    stale_index = StoredSuffixIndex(spark, tmp_path)
    batch_matches, level_counts = [], []
    for _ in range(3):
        index = StoredSuffixIndex(spark, tmp_path)
        batch_matches.append(
            index.add(texts_df.filter(f"doc_id DIV 15 = {index.n_batches}"))
        )
        index.drop()
        level_counts.append(len(index.levels))
    with pytest.raises(RuntimeError, match="another run"):
        stale_index.add(texts_df.limit(1))

    reopened_index = StoredSuffixIndex(spark, tmp_path)
    assert level_counts == [1, 1, 2] and reopened_index.n_batches == 3
    matches_df = (
        batch_matches[0]
        .union(batch_matches[1])
        .union(reopened_index.levels[-1].matches)
    )
    result = remove_spans(texts_df, repeated_spans(texts_df, matches_df, 100))
    assert sorted(map(tuple, result.collect())) == reference_repeats(rows, 100)


def test_common_short_phrase_does_not_inflate_candidate_matches(spark):
    rng = random.Random(2)
    phrase = "a made-up phrase that every text holds"
    noise = [rng.randbytes(100).hex() for _ in range(1000)]
    rows = [
        (doc_id, noise[2 * doc_id] + phrase + noise[2 * doc_id + 1])
        for doc_id in range(500)
    ]
    rows = [
        (doc_id, text.replace("made-up", f"made-{doc_id % 25:02}"))
        for doc_id, text in rows
    ]
    assert (
        SuffixIndex().add(corpus.get_unique_texts(documents(spark, rows))).count() <= 6
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
