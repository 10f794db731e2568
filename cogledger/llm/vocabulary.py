"""Count the words in a corpus and encode it as word ids.

The vocabulary grows with the corpus, so it stays a distributed table. Each block of documents looks
up its distinct words in the partitions of that table, so even the most frequent word costs only one
lookup per block. Words are identified by a 63-bit hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus, words
from cogledger.operators.sizing import add_row_numbers
from cogledger.sources.scratch import ScratchTable

UNKNOWN_ID = 0

_END_OF_TEXT = 0
_WORDS_PER_TASK = 1_000_000
_BLOCK_SCHEMA = "block long, doc_ids array<long>, learns array<boolean>, lengths array<long>, tokens binary"


class TokenBlocks(NamedTuple):
    """A materialised corpus with one row per block of document ``lengths`` and ``tokens``."""

    table: ScratchTable
    n_blocks: int
    n_tokens: int
    n_block_words: int


class Unigrams(NamedTuple):
    """Unigram counts by word id, run-length encoded since ids rank words by frequency.

    N tokens allow at most sqrt(2N) distinct counts, so this is small enough to broadcast.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, with one extra entry for all unknown words."""
        return (counts + 1) / (self.n_tokens + self.n_words + 1)


def tokenize(
    documents: DataFrame, is_training: Column, block_bytes: int
) -> TokenBlocks:
    """Split texts into lower-case words plus an end-of-text token, using block-local ids."""

    def tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in corpus.blocks(batches, block_bytes):
            yield _tokenize_block(block_id, rows)

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("learns"),
        corpus.encode_utf8("text").alias("text"),
    )
    schema = f"{_BLOCK_SCHEMA}, words array<long>, counts array<int>, n_tokens long, n_words long"
    table = ScratchTable(texts.mapInArrow(tokenize_blocks, schema), "tokens")
    totals = table.rows.select(
        F.count("*"), F.sum("n_tokens"), F.sum("n_words")
    ).fillna(0)
    return TokenBlocks(table, *totals.first())


def count_words(blocks: TokenBlocks) -> tuple[DataFrame, Unigrams]:
    """Return the training vocabulary (``word``, ``count``, ``id``) and its unigram counts."""
    word_counts = (
        blocks.table.rows.select(F.inline(F.arrays_zip("words", "counts")))
        .filter("counts > 0")
        .groupBy(F.col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    with ScratchTable(word_counts, "word-counts") as counts:
        ranked = add_row_numbers(
            counts.withColumn("rank", -F.col("count")), [], ["rank", "word"], "id"
        )
        ranked = ranked.select("word", "count", (F.col("id") + 1).alias("id"))
        vocabulary = ScratchTable(ranked, "vocabulary").rows
    histogram = vocabulary.groupBy("count").agg(F.count("*")).collect()
    counts, run_lengths = np.array([(0, 1), *sorted(histogram, reverse=True)]).T
    first_ids = arrays.lengths_to_offsets(run_lengths)
    return vocabulary, Unigrams(
        first_ids[:-1], counts, int(counts @ run_lengths), int(first_ids[-1]) - 1
    )


def encode(blocks: TokenBlocks, vocabulary: DataFrame) -> TokenBlocks:
    """Replace the blocks with ones whose tokens are vocabulary ids or ``UNKNOWN_ID``."""
    rows = blocks.table.rows
    total_words = blocks.n_block_words + vocabulary.count()
    n_partitions = corpus.choose_partition_count(
        rows.sparkSession, total_words, _WORDS_PER_TASK
    )
    hashes_per_partition = (2**62 + n_partitions) // n_partitions

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in corpus.iter_single_rows(batches):
            hashes, _ = arrays.from_lists(row["words"])
            routes, offsets = corpus.split_by_partition(
                row["block"][0], (hashes >> 1) // hashes_per_partition
            )
            yield pa.record_batch({**routes, "words": arrays.to_lists(hashes, offsets)})

    def look_up_ids(requests: pa.Table, vocab_partition: pa.Table) -> pa.Table:
        hashes, offsets = arrays.from_lists(requests["words"])
        vocab_partition = vocab_partition.sort_by("word")
        indices = np.searchsorted(vocab_partition["word"].to_numpy(), hashes)
        vocab_hashes, ids = (
            np.append(vocab_partition[name].to_numpy(), -1) for name in ("word", "id")
        )
        ids = np.where(vocab_hashes[indices] == hashes, ids[indices], UNKNOWN_ID)
        return requests.select(["part", "block"]).append_column(
            "ids", arrays.encode_varints(ids, offsets)
        )

    def remap_tokens(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids, _ = arrays.decode_varints(responses.sort_by("part")["ids"])
        tokens, _ = arrays.decode_varints(block["tokens"])
        return block.drop_columns("tokens").append_column(
            "tokens", arrays.encode_varints(ids[tokens])
        )

    requests = rows.select("block", "words").mapInArrow(
        build_requests, f"{corpus.ROUTING_SCHEMA}, words array<long>"
    )
    word_partition = F.expr(f"shiftright(word, 1) DIV {hashes_per_partition}")
    responses = (
        corpus.group_by_partition(requests, n_partitions)
        .cogroup(
            corpus.group_by_partition(
                vocabulary.select("word", "id"), n_partitions, word_partition
            )
        )
        .applyInArrow(look_up_ids, f"{corpus.ROUTING_SCHEMA}, ids binary")
    )
    tokens = rows.select("block", "doc_ids", "learns", "lengths", "tokens")
    encoded = (
        corpus.group_by_block(tokens, blocks.n_blocks)
        .cogroup(corpus.group_by_block(responses, blocks.n_blocks))
        .applyInArrow(remap_tokens, _BLOCK_SCHEMA)
    )
    with blocks.table:
        return blocks._replace(table=ScratchTable(encoded, "word-ids"))


def _tokenize_block(block_id: int, rows: pa.Table) -> pa.RecordBatch:
    spans = words.split(rows["text"], words.LOWER_CASE_RULE)
    hashes = np.insert(
        (spans.hashes() >> 1).view(np.int64), spans.offsets[1:], _END_OF_TEXT
    )
    distinct_hashes, tokens = np.unique(hashes, return_inverse=True)
    lengths = np.diff(spans.offsets) + 1
    is_training = rows["learns"].to_numpy()
    counts = np.bincount(
        tokens[np.repeat(is_training, lengths)], minlength=len(distinct_hashes)
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": arrays.to_lists(arrays.whole(rows["doc_id"])),
            "learns": arrays.to_lists(is_training),
            "lengths": arrays.to_lists(lengths),
            "tokens": arrays.encode_varints(tokens),
            "words": arrays.to_lists(distinct_hashes),
            "counts": arrays.to_lists(counts.astype(np.int32)),
            "n_tokens": [len(tokens)],
            "n_words": [len(distinct_hashes)],
        }
    )
