import random

import pytest

from cogledger.llm.decontamination import contamination
from cogledger.llm.phrase_index import build_index, find_matches
from tests.llm.support import (
    edge_case_rows,
    texts_by_id,
    documents,
    lower_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, tuples

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def hit_words(rows, items, window, slop):
    """Return every ``(doc_id, item_id, word position)`` covered by a match, using brute force."""
    hits = set()
    for doc_id, text in texts_by_id(rows).items():
        text = lower_words(text, WORD_PATTERN)
        for item_id, item in items:
            item = lower_words(item, WORD_PATTERN)
            for offset in range(max(len(item) - window + 1, bool(item))):
                phrase = item[offset : offset + window]
                for start in (
                    pos for pos, word in enumerate(text) if word == phrase[0]
                ):
                    remaining = enumerate(
                        text[start : start + len(phrase) + slop], start
                    )
                    positions = [
                        next((pos for pos, w in remaining if w == word), None)
                        for word in phrase
                    ]
                    if None not in positions:
                        hits |= {
                            (doc_id, item_id, pos)
                            for pos in range(start, positions[-1] + 1)
                        }
    return hits


@pytest.mark.parametrize("slop", [0, 2])
def test_find_matches_agrees_with_brute_force(spark, slop):
    rng = random.Random(slop)

    def random_text(max_words):
        return " ".join(
            rng.choices("a A, b c! dé 9".split(), k=rng.randint(0, max_words))
        )

    rows = [(doc_id, random_text(40)) for doc_id in range(80)] + edge_case_rows(100)
    items = [(item_id, random_text(9)) for item_id in range(12)] + [
        (20, None),
        (21, "ONE"),
        (22, "zz"),
    ]
    index = build_index(documents(spark, rows), block_bytes=1500)
    matches = find_matches(
        index, benchmark(spark, items * 2), window=5, slop=slop, lot_bytes=250
    )
    hits = {
        (row[0], row[1], pos)
        for row in matches.collect()
        for pos in range(row.start, row.end)
    }
    assert hits == hit_words(rows, items, 5, slop)


def test_flags_contamination_at_five_percent_overlap(spark):
    item = random_words(20, "item")
    other_item = random_words(13, "other")
    texts = {
        1: item[:13] + random_words(247, 1),
        2: item[:13] + random_words(248, 2),
        3: item[:12],
        4: item[12:] + ["--"] + item + other_item,
    }
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()] + [
        (5, None),
        (6, ""),
    ]
    items = [
        (7, ", ".join(item)),
        (10, " ".join(item[3:16])),
        (None, " ".join(other_item)),
    ]
    index = build_index(
        documents(spark, rows + rows[:1] + [(None, " ".join(item))], partitions=1)
    )
    assert sorted(
        map(tuple, contamination(index, benchmark(spark, items)).collect())
    ) == [
        (1, 260, 13, [7], True),
        (2, 261, 13, [7], False),
        (3, 12, 0, [], False),
        (4, 41, 33, [7, 10], True),
        (5, 0, 0, [], False),
        (6, 0, 0, [], False),
    ]
    assert tuples(contamination(index, benchmark(spark, [])), "n_hit") == [(0,)] * 6


def test_empty_corpus_returns_no_rows(spark):
    index = build_index(documents(spark, []))
    assert contamination(index, benchmark(spark, [(1, "some words")])).collect() == []
