"""Score documents with an unpruned trigram model stored as sharded Elias-Fano tries.

Each n-gram order is smoothed using the next lower order as a Dirichlet prior of weight m:

    P(c | a b) = (n(a b c) + m3 * P(c | b)) / (n(a b) + m3)
    P(c | b)   = (n(b c)   + m2 * P(c))     / (n(b)   + m2)

The model grows with the corpus, so it is never broadcast. Instead, each block of documents routes
its distinct trigrams and their training counts to shards by context, and receives quantised
probability codes in return. Tokens are lower-cased words plus an end-of-document token, which also
serves as the context of a document's first word.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus, vocabulary
from cogledger.llm.ngram_trie import (
    ABSENT_CODE,
    PROBABILITY_BY_CODE,
    TrigramTrie,
    mapped_trie,
)
from cogledger.llm.vocabulary import UNKNOWN_ID, TokenBlocks, Unigrams
from cogledger.session import broadcast_by_value, new_scratch_path
from cogledger.sources import filesystem
from cogledger.sources.scratch import ScratchTable
from cogledger.sources.store import save

_TRIGRAM_SCHEMA = (
    f"{corpus.ROUTING_SCHEMA}, first binary, second binary, third binary, counts binary"
)
_LOOKUP_RESULT_SCHEMA = f"{corpus.ROUTING_SCHEMA}, codes binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_LOOKUP_BATCH_SIZE = 2**16
_ID_BITS = 31


class ModelOptions(NamedTuple):
    """Model settings. The priors control smoothing; the sizes only affect partitioning."""

    bigram_prior: float = 2000.0
    trigram_prior: float = 15.0
    shard_tokens: int = 1_000_000
    block_bytes: int = corpus.BLOCK_BYTES


class ShardLayout(NamedTuple):
    """Hash partitioning of trigrams by context, with salting for hot contexts.

    A hot context is salted across ``spreads`` consecutive shards. A context is hot if it exceeds a
    quarter of the target shard size, so there are at most four hot contexts per shard.
    """

    shards: int
    hot_keys: np.ndarray
    hot_counts: np.ndarray
    spreads: np.ndarray

    def hot_rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hot contexts in ``keys`` and their positions in ``hot_keys``."""
        positions = np.searchsorted(self.hot_keys, keys)
        rows = np.flatnonzero(np.append(self.hot_keys, -1)[positions] == keys)
        return rows, positions[rows]

    def home(self, keys: np.ndarray) -> np.ndarray:
        return (arrays.mix64(keys) % self.shards).view(np.int64)

    def shard_of(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        keys = _pack_context_keys(first, second)
        shard_ids, (rows, hot_idx) = self.home(keys), self.hot_rows(keys)
        shard_ids[rows] = (
            shard_ids[rows] + third[rows] % self.spreads[hot_idx]
        ) % self.shards
        return shard_ids


class LanguageModel(NamedTuple):
    """A fitted model: a vocabulary table and a shared ``folder`` with one trie file per shard."""

    words: DataFrame
    unigrams: Unigrams
    layout: ShardLayout
    folder: str
    options: ModelOptions


class _SharedModelState(NamedTuple):
    """The model state broadcast to every task."""

    unigrams: Unigrams
    layout: ShardLayout
    folder: str
    options: ModelOptions


def fit_and_score(
    documents: DataFrame,
    train_filter: Column,
    options: ModelOptions = ModelOptions(),
    model_folder: str | None = None,
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows matching ``train_filter``, and score all rows as ``score`` does.

    With no training rows, every token is out of vocabulary and all scores are 0. If ``model_folder``
    is given, it must not exist yet, and the model is saved there for ``load_model``.
    """
    spark = documents.sparkSession
    root = filesystem.make_task_folder(
        spark, model_folder or new_scratch_path(spark, "ngram-tries")
    )
    blocks = vocabulary.tokenize(documents, train_filter, options.block_bytes)
    vocab, unigrams = vocabulary.count_words(blocks)
    blocks = vocabulary.encode(blocks, vocab)
    layout = _plan_shards(blocks, unigrams, options.shard_tokens)
    state_bc = broadcast_by_value(
        spark, _SharedModelState(unigrams, layout, root, options)
    )

    def build_and_lookup(shard: pa.Table, requests: pa.Table) -> pa.Table:
        return _lookup_trigrams(
            shard["part"][0].as_py(), requests, state_bc.value, build=True
        )

    all_shards = spark.range(layout.shards).select(F.col("id").alias("part"))
    lookup_results = (
        corpus.group_by_partition(all_shards, layout.shards)
        .cogroup(
            corpus.group_by_partition(_route_trigrams(blocks, state_bc), layout.shards)
        )
        .applyInArrow(build_and_lookup, _LOOKUP_RESULT_SCHEMA)
    )
    scores = _score_blocks(blocks, lookup_results, state_bc)
    if model_folder:
        vocab = save(vocab, f"{model_folder}/words")
        # Write the header last, so that it acts as a commit marker for the model.
        header = json.dumps(
            [unigrams, layout, options], default=lambda array: array.tolist()
        )
        filesystem.claim(spark, f"{model_folder}/header", header)
    return LanguageModel(vocab, unigrams, layout, root, options), scores


def load_model(spark: SparkSession, model_folder: str) -> LanguageModel:
    """Load a model fully written by ``fit_and_score``, even if its folder has since been moved."""
    header = filesystem.read_text(spark, f"{model_folder}/header")
    if header is None:
        raise FileNotFoundError(f"no finished model in {model_folder}")
    unigrams, layout, options = (
        cls._make(
            np.array(value, np.int64) if isinstance(value, list) else value
            for value in fields
        )
        for cls, fields in zip(
            (Unigrams, ShardLayout, ModelOptions), json.loads(header)
        )
    )
    vocab = spark.read.parquet(filesystem.literal(f"{model_folder}/words"))
    return LanguageModel(
        vocab, unigrams, layout, filesystem.to_pyarrow_uri(spark, model_folder), options
    )


def score(model: LanguageModel, documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under the
    unigram model alone. Null or empty text consists of only the end token. Both scoring and training
    treat every row independently, including duplicates and rows with a null id. Other columns are
    ignored, and an empty input returns no rows.
    """
    spark = documents.sparkSession
    n_shards = model.layout.shards
    options = model.options
    blocks = vocabulary.tokenize(documents, F.lit(False), options.block_bytes)
    blocks = vocabulary.encode(blocks, model.words)
    state_bc = broadcast_by_value(spark, _SharedModelState(*model[1:]))

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in corpus.iter_text_chunks(batch["counts"], options.shard_tokens):
                yield _lookup_trigrams(
                    batch["part"][0].as_py(), batch[chunk], state_bc.value, build=False
                )

    # Salt each shard's lookups across several tasks when the input is much larger than the model.
    n_salts = max(
        1,
        corpus.choose_partition_count(spark, blocks.n_tokens, options.shard_tokens)
        // n_shards,
    )
    partition_id = F.col("part") * n_salts + F.pmod(F.hash("block"), F.lit(n_salts))
    requests = _route_trigrams(blocks, state_bc).repartitionById(
        n_shards * n_salts, partition_id
    )
    return _score_blocks(
        blocks, requests.mapInArrow(lookup_batches, _LOOKUP_RESULT_SCHEMA), state_bc
    )


def _plan_shards(
    blocks: TokenBlocks, unigrams: Unigrams, shard_tokens: int
) -> ShardLayout:
    """Choose the shard count and detect hot contexts.

    Only bigrams of two frequent words can be hot, so no others are counted.
    """
    df = blocks.table.rows
    hot_threshold = max(shard_tokens // 4, 1)
    n_shards = corpus.choose_partition_count(
        df.sparkSession, unigrams.n_tokens, shard_tokens
    )
    first_ids = np.append(unigrams.first_ids, unigrams.n_words + 1)
    first_rare_id = int(
        first_ids[np.count_nonzero(unigrams.counts > hot_threshold) + 1]
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in corpus.iter_single_rows(batches):
            (first, second, _), train_mask = _extract_trigrams(block)
            is_frequent = train_mask & (np.maximum(first, second) < first_rare_id)
            keys = np.sort(_pack_context_keys(first[is_frequent], second[is_frequent]))
            offsets = arrays.run_offsets(keys)
            yield pa.record_batch(
                {"key": keys[offsets[:-1]], "count": np.diff(offsets)}
            )

    bigrams = df.mapInArrow(count_bigrams, "key long, count long").groupBy("key")
    hot_contexts = (
        bigrams.agg(F.sum("count").alias("count"))
        .filter(F.col("count") > hot_threshold)
        .toArrow()
    )
    keys, counts = (column.to_numpy() for column in hot_contexts.sort_by("key").columns)
    return ShardLayout(
        n_shards, keys, counts, np.minimum(-(-counts // hot_threshold), n_shards)
    )


def _route_trigrams(blocks: TokenBlocks, state_bc: Broadcast) -> DataFrame:
    """Build one lookup request per block and shard, holding distinct trigrams and training counts."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in corpus.iter_single_rows(batches):
            (first, second, third), train_mask = _extract_trigrams(block)
            shard_ids = state_bc.value.layout.shard_of(first, second, third)
            unique_idx, inverse = arrays.distinct(shard_ids, first, second, third)
            counts = np.bincount(inverse[train_mask], minlength=len(unique_idx))
            requests, offsets = corpus.split_by_partition(
                block["block"][0], shard_ids[unique_idx]
            )
            requests["first"] = arrays.encode_deltas(first[unique_idx], offsets)
            requests["second"] = arrays.encode_varints(second[unique_idx], offsets)
            requests["third"] = arrays.encode_varints(third[unique_idx], offsets)
            yield pa.record_batch(
                {**requests, "counts": arrays.encode_varints(counts, offsets)}
            )

    return blocks.table.rows.mapInArrow(build_requests, _TRIGRAM_SCHEMA)


def _score_blocks(
    blocks: TokenBlocks, lookup_results: DataFrame, state_bc: Broadcast
) -> DataFrame:
    def score_block(block: pa.Table, codes: pa.Table) -> pa.Table:
        return _score_documents(block, codes, state_bc.value)

    with blocks.table as blocks_df, ScratchTable(
        lookup_results, "ngram-codes"
    ) as lookup_results:
        groups = corpus.group_by_block(blocks_df, blocks.n_blocks)
        groups = groups.cogroup(corpus.group_by_block(lookup_results, blocks.n_blocks))
        return ScratchTable(
            groups.applyInArrow(score_block, _SCORE_SCHEMA), "scores"
        ).rows


def _extract_trigrams(
    block: pa.RecordBatch | pa.Table,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the trigram centred on each token, and a mask of the training tokens.

    An end token is followed by ``UNKNOWN_ID`` rather than the next document's first word.
    """
    tokens, _ = arrays.decode_varints(block["tokens"])
    lengths, train_mask = (
        arrays.from_lists(block[name])[0] for name in ("lengths", "learns")
    )
    next_tokens = np.roll(tokens, -1)
    next_tokens[np.cumsum(lengths) - 1] = UNKNOWN_ID
    return [np.roll(tokens, 1), tokens, next_tokens], train_mask.repeat(lengths)


def _pack_context_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two word ids into one key. Only words far too rare for a hot context can collide."""
    max_id = (1 << _ID_BITS) - 1
    return (np.minimum(first, max_id) << _ID_BITS) | np.minimum(second, max_id)


def _lookup_trigrams(
    shard_id: int,
    requests: pa.RecordBatch | pa.Table,
    state: _SharedModelState,
    build: bool,
) -> pa.RecordBatch | pa.Table:
    """Look up trigrams in a shard's trie, first building it from the requests if ``build`` is set."""
    layout = state.layout
    uri = f"{state.folder}/{shard_id}.arrow"
    first, offsets = arrays.decode_deltas(requests["first"])
    other_columns = (
        arrays.decode_varints(requests[name])[0]
        for name in ("second", "third", "counts")
    )
    # Every shard a hot context is salted across needs its node, even if it received none of its trigrams.
    hot_keys = layout.hot_keys[
        (shard_id - layout.home(layout.hot_keys)) % layout.shards < layout.spreads
    ]
    placeholders = (
        *np.divmod(hot_keys, 1 << _ID_BITS),
        np.full_like(hot_keys, UNKNOWN_ID),
        np.zeros_like(hot_keys),
    )
    *trigrams, counts = map(np.append, (first, *other_columns), placeholders)

    unique_idx, inverse = arrays.distinct(*trigrams)
    trigrams = [word_ids[unique_idx] for word_ids in trigrams]
    if build:
        counts = np.bincount(inverse, counts)
        keep_mask = counts > 0
        keep_mask[inverse[len(first) :]] = True
        _build_trie(
            [word_ids[keep_mask] for word_ids in trigrams], counts[keep_mask], state
        ).save(uri)

    codes = np.empty((len(unique_idx), 3), np.uint8)
    with mapped_trie(uri) as trie:
        for start in range(0, len(codes), _LOOKUP_BATCH_SIZE):
            chunk = slice(start, start + _LOOKUP_BATCH_SIZE)
            codes[chunk] = trie.look_up(*(word_ids[chunk] for word_ids in trigrams))
    codes = arrays.to_binary(
        codes.take(inverse[: len(first)], axis=0).ravel(), 3 * offsets
    )
    return requests.select(["part", "block"]).append_column("codes", codes)


def _build_trie(
    trigrams: list[np.ndarray], counts: np.ndarray, state: _SharedModelState
) -> TrigramTrie:
    unigrams, layout, _, options = state
    context_offsets = arrays.run_offsets(*trigrams[:2])
    first, second = (word_ids[context_offsets[:-1]] for word_ids in trigrams[:2])
    bigram_counts = arrays.sums(counts, context_offsets)
    rows, hot_idx = layout.hot_rows(_pack_context_keys(first, second))
    bigram_counts[rows] = layout.hot_counts[hot_idx]

    bigram_probs = _bigram_probability(
        bigram_counts, unigrams.count(first), unigrams.count(second), unigrams, options
    )
    totals = bigram_counts + options.trigram_prior
    discounted_probs = counts / np.repeat(totals, np.diff(context_offsets))
    return TrigramTrie.encode(
        trigrams, [bigram_probs, options.trigram_prior / totals, discounted_probs]
    )


def _bigram_probability(
    bigram_counts: np.ndarray | int,
    context_counts: np.ndarray,
    word_counts: np.ndarray,
    unigrams: Unigrams,
    options: ModelOptions,
) -> np.ndarray:
    prior = options.bigram_prior
    return (bigram_counts + prior * unigrams.probability(word_counts)) / (
        context_counts + prior
    )


def _score_documents(
    block: pa.Table, lookup_results: pa.Table, state: _SharedModelState
) -> pa.Table:
    """Map codes back to tokens using the request order, and sum log probabilities per document."""
    unigrams, layout, _, options = state
    trigrams, _ = _extract_trigrams(block)
    _, inverse = arrays.distinct(layout.shard_of(*trigrams), *trigrams)
    codes, _ = arrays.from_binary(lookup_results.sort_by("part")["codes"])
    bigram_codes, backoff_codes, discounted_codes = (
        codes.reshape(-1, 3).take(inverse, axis=0).T
    )

    counts = unigrams.count(trigrams[1])
    unseen_probs = _bigram_probability(0, np.roll(counts, 1), counts, unigrams, options)
    bigram_probs = np.where(
        bigram_codes == ABSENT_CODE, unseen_probs, PROBABILITY_BY_CODE[bigram_codes]
    )
    # Shift by one: the trigram ending at a token is the one centred on the previous token.
    trigram_probs = PROBABILITY_BY_CODE[np.roll(backoff_codes, 1)] * bigram_probs
    trigram_probs += PROBABILITY_BY_CODE[np.roll(discounted_codes, 1)]
    lengths, _ = arrays.from_lists(block["lengths"])
    offsets = arrays.lengths_to_offsets(lengths)
    doc_starts = offsets[:-1]
    trigram_probs[doc_starts] = bigram_probs[doc_starts]
    return pa.table(
        {
            "doc_id": arrays.whole(block["doc_ids"]).flatten(),
            "n_tokens": lengths,
            "n_known": arrays.sums(counts > 0, offsets),
            "base_score": np.add.reduceat(
                np.log10(unigrams.probability(counts)), doc_starts
            ),
            "score": np.add.reduceat(
                np.log10(np.minimum(trigram_probs, 1)), doc_starts
            ),
        }
    )
