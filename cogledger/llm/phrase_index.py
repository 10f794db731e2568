"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: each text block has its own posting list per term. Building
it needs no shuffle, and even the most frequent term's postings are no more skewed than the text.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus, words
from cogledger.session import broadcast_by_value
from cogledger.sources.scratch import ScratchTable

_ENTRY_SCHEMA = "block long, term binary, positions binary, doc_id long, first_word long, n_words long"
_CANDIDATE_BATCH_SIZE = 2**19
_POSITION_BITS = 32


class PhraseIndex(NamedTuple):
    """Materialized index ``entries``: one posting list per (block, term) and one row per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    entries can be saved to a table and reloaded with ``PhraseIndex(table)``.
    """

    entries: DataFrame

    @property
    def documents(self) -> DataFrame:
        """Each document's ``block``, its ``first_word`` position in that block, and ``n_words``."""
        document_rows = self.entries.filter(F.col("doc_id").isNotNull())
        return document_rows.select("block", "doc_id", "first_word", "n_words")


def build_index(
    documents: DataFrame, block_bytes: int = corpus.BLOCK_BYTES
) -> PhraseIndex:
    """Index every word of every document, after deduplicating with ``corpus.get_unique_texts``."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in corpus.blocks(batches, block_bytes):
            yield from _build_block_entries(block_id, rows).to_batches()

    entries = corpus.get_unique_texts(documents).mapInArrow(
        index_partition, _ENTRY_SCHEMA
    )
    return PhraseIndex(ScratchTable(entries, "phrase-index").rows)


def find_matches(
    index: PhraseIndex,
    items: DataFrame,
    window: int,
    slop: int = 0,
    lot_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words of an item (``item_id``, ``text``).

    An item shorter than ``window`` forms a single window, and an item without words forms none.
    With ``slop`` 0, a window must match as an exact phrase. Otherwise its words must appear in
    order with at most ``slop`` intervening words in total, and the shortest match from each start
    position is used. Matches never cross document boundaries.

    Returns ``doc_id``, ``item_id`` and the word positions ``[start, end)``, with overlapping
    matches of an item's text merged. Items are broadcast in batches of about ``lot_bytes``.
    """
    items = items.select("item_id", corpus.encode_utf8("text").alias("text")).distinct()
    ((total_bytes,),) = items.select(F.sum(F.octet_length("text") + 16)).collect()
    n_batches = max(1, math.ceil((total_bytes or 0) / lot_bytes))
    n_blocks = index.documents.select("block").distinct().count()
    item_batch = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_batches))
    batch_matches = (
        _search(
            index,
            n_blocks,
            items.filter(item_batch == batch_id).toArrow(),
            window,
            slop,
        )
        for batch_id in range(n_batches)
    )
    return reduce(DataFrame.union, batch_matches)


class _Windows(NamedTuple):
    """Query windows as slices of ``terms``, the items' words encoded as vocabulary ids."""

    item_ids: pa.Array
    terms: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _build_block_entries(block_id: int, rows: pa.Table) -> pa.Table:
    tokens = words.split(rows["text"], words.NO_PUNCTUATION_RULE)
    terms, term_ids = tokens.dictionary()
    positions = arrays.encode_deltas(
        arrays.stable_argsort(term_ids),
        arrays.lengths_to_offsets(np.bincount(term_ids)),
    )
    doc_ranges = {"first_word": tokens.offsets[:-1], "n_words": np.diff(tokens.offsets)}
    entry_columns = {"term": terms, "positions": positions}, {
        "doc_id": rows["doc_id"],
        **doc_ranges,
    }
    entries = pa.concat_tables(map(pa.table, entry_columns), promote_options="default")
    return entries.add_column(0, "block", pa.repeat(block_id, len(entries)))


def _search(
    index: PhraseIndex, n_tasks: int, items: pa.Table, window: int, slop: int
) -> DataFrame:
    """Shuffle the postings for one item batch to one task per block and intersect them."""
    spark = index.entries.sparkSession
    tokens = words.split(items["text"], words.NO_PUNCTUATION_RULE)
    vocabulary, terms = tokens.dictionary()
    n_words = np.diff(tokens.offsets)
    n_windows = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
    item_indices = arrays.parent_indices(n_windows)
    starts = arrays.concat_ranges(tokens.offsets[:-1], n_windows)
    lengths = np.minimum(n_words, window)[item_indices]
    windows = _Windows(
        arrays.whole(items["item_id"]), terms, item_indices, starts, lengths
    )
    broadcast_windows = broadcast_by_value(spark, windows)

    term_lookup = pa.table({"term": vocabulary, "number": np.arange(len(vocabulary))})
    postings = index.entries.join(
        F.broadcast(spark.createDataFrame(term_lookup)), "term"
    )
    postings = postings.select(F.col("block").alias("block"), "number", "positions")

    def search_block(posting_lists: pa.Table, documents: pa.Table) -> pa.Table:
        return _find_block_matches(
            broadcast_windows.value, posting_lists, documents, slop
        )

    ((_, id_type),) = spark.createDataFrame(items.select(["item_id"])[:0]).dtypes
    matches = (
        corpus.group_by_block(postings, n_tasks)
        .cogroup(corpus.group_by_block(index.documents, n_tasks))
        .applyInArrow(
            search_block, f"doc_id long, item_id {id_type}, start long, end long"
        )
    )
    materialized = ScratchTable(matches, "phrase-matches").rows
    broadcast_windows.destroy()
    return materialized


def _find_block_matches(
    windows: _Windows, posting_lists: pa.Table, documents: pa.Table, slop: int
) -> pa.Table:
    documents = documents.sort_by(
        [("first_word", "ascending"), ("n_words", "ascending")]
    )
    doc_offsets = arrays.lengths_to_offsets(documents["n_words"].to_numpy())
    spans = [(np.empty(0, np.int64),) * 3]
    for window_indices, starts, ends in _intersect_postings(
        windows, posting_lists.sort_by("number"), slop
    ):
        within_doc = ends <= doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
        items = windows.items[window_indices[within_doc]]
        spans.append(
            arrays.merge_spans(
                items, starts[within_doc], ends[within_doc], touching=False
            )
        )
    items, starts, ends = arrays.merge_spans(
        *map(np.concatenate, zip(*spans)), touching=False
    )
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "item_id": windows.item_ids.take(items),
            "start": starts - doc_offsets[doc_indices],
            "end": ends - doc_offsets[doc_indices],
        }
    )


def _intersect_postings(
    windows: _Windows, posting_lists: pa.Table, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window index, start and end of every match in a block, in bounded batches.

    Candidate starts are the positions of a window's rarest term minus its offset in the window.
    They are then filtered against the shifted posting lists of the other terms, rarest first.
    """
    positions, offsets = arrays.decode_deltas(posting_lists["positions"])
    block_term_ids = posting_lists["number"].to_numpy()
    counts = np.zeros(windows.terms.max(initial=0) + 1, np.int64)
    counts[block_term_ids] = np.diff(offsets)
    term_offsets = arrays.lengths_to_offsets(counts)
    postings = (arrays.parent_indices(counts) << _POSITION_BITS) + positions
    postings = np.append(postings, np.iinfo(np.int64).max)

    def find_next_positions(terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's next position, or a position past the block's end if it has none."""
        base = terms.astype(np.int64) << _POSITION_BITS
        return postings[np.searchsorted(postings, base + min_positions)] - base

    missing_cumsum = arrays.lengths_to_offsets(counts[windows.terms] == 0)
    has_all_terms = (
        missing_cumsum[windows.starts]
        == missing_cumsum[windows.starts + windows.lengths]
    )
    for length in np.unique(windows.lengths[has_all_terms]):
        window_indices = np.flatnonzero(has_all_terms & (windows.lengths == length))
        terms = windows.terms[windows.starts[window_indices, None] + np.arange(length)]
        rarity_order = np.argsort(counts[terms], axis=1)
        rarest = terms[np.arange(len(window_indices)), rarity_order[:, 0]]
        for chunk in arrays.lots(counts[rarest] * (slop + 1), _CANDIDATE_BATCH_SIZE):
            rows = chunk.start + arrays.parent_indices(counts[rarest[chunk]])
            starts = positions[
                arrays.concat_ranges(term_offsets[rarest[chunk]], counts[rarest[chunk]])
            ]
            starts = (starts - rarity_order[rows, 0])[:, None] - np.arange(slop + 1)
            rows = np.repeat(rows, slop + 1)[starts.ravel() >= 0]
            starts = starts[starts >= 0]
            for shifts in rarity_order.T[1:]:
                expected = starts + shifts[rows]
                within_slop = (
                    find_next_positions(terms[rows, shifts[rows]], expected)
                    <= expected + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            ends = starts if slop else starts + length
            for shift in range(length if slop else 0):
                next_positions = find_next_positions(terms[rows, shift], ends)
                in_order = next_positions <= starts + (shift + slop if shift else 0)
                rows = rows[in_order]
                starts = starts[in_order]
                ends = next_positions[in_order] + 1
            yield window_indices[rows], starts, ends
