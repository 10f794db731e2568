"""Document shingle sets, sorted by ascending frequency, with adaptive prefix lengths.

Each shingle's document frequency is counted over the whole corpus in a table of hashed cells that
scales with corpus size. Counts are pre-aggregated per block, so a block emits each cell once
however frequent its shingle is. Occasional hash collisions overestimate a frequency, which only
adds some candidate pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus, words
from cogledger.sources.scratch import ScratchTable

_MAX_PREFIX_MATCHES = 8
_SHINGLES_PER_TASK = 1_500_000
_CELL_BITS = 27

# Approximate cost of verifying a pair, in postings joined per shingle of one set.
_VERIFICATION_COST = 0.25


def shingle_sets(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int = corpus.BLOCK_BYTES,
) -> DataFrame:
    """Return each document's set ``size``, plus similarity-join inputs for those that can match.

    ``shared`` lists the hashes of the shingles that also occur in other documents, rarest first.
    It is empty if there are too few to reach the threshold, as is the case for most documents.
    ``matches`` is the number of prefix shingles a candidate must share, ``digest`` is identical
    for equal sets, and ``popularity`` is the mean log frequency of the shingles.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in corpus.blocks(batches, block_bytes):
            yield _pack_block(block_id, rows)

    schema = (
        "block long, n_gaps long, doc_ids array<long>, bounds array<long>, text binary"
    )
    with ScratchTable(texts.mapInArrow(pack_blocks, schema), "text-blocks") as blocks:
        n_blocks, n_gaps = (
            blocks.select(F.count("*"), F.sum("n_gaps")).fillna(0).first()
        )
        n_partitions = corpus.choose_partition_count(
            texts.sparkSession, n_gaps, _SHINGLES_PER_TASK
        )

        def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in corpus.iter_single_rows(batches):
                cells = _hashes_to_cells(_hash_shingles(block, width)[0], n_partitions)
                cells, counts = np.unique(cells, return_counts=True)
                columns, offsets = corpus.split_by_partition(
                    block["block"][0], cells >> _CELL_BITS
                )
                columns["cells"] = arrays.encode_deltas(
                    cells & (1 << _CELL_BITS) - 1, offsets
                )
                columns["counts"] = arrays.encode_varints(counts, offsets)
                yield pa.record_batch(columns)

        def sum_counts(partition: pa.Table) -> pa.Table:
            cells, offsets = arrays.decode_deltas(partition["cells"])
            _, cell_indices = arrays.distinct(cells)
            totals = np.bincount(
                cell_indices, arrays.decode_varints(partition["counts"])[0]
            ).astype(np.int64)
            counts = arrays.encode_varints(totals[cell_indices], offsets)
            return partition.select(["part", "block"]).append_column("counts", counts)

        def build_block_sets(block: pa.Table, cell_totals: pa.Table) -> pa.Table:
            hashes, offsets = _hash_shingles(block, width)
            totals, _ = arrays.decode_varints(cell_totals.sort_by("part")["counts"])
            frequencies = totals[
                arrays.distinct(_hashes_to_cells(hashes, n_partitions))[1]
            ]
            sets = _build_ordered_sets(hashes, frequencies, offsets, threshold)
            return pa.table(
                {"doc_id": arrays.whole(block["doc_ids"]).flatten(), **sets}
            )

        partial_counts = blocks.mapInArrow(
            count_cells, f"{corpus.ROUTING_SCHEMA}, cells binary, counts binary"
        )
        totals = corpus.group_by_partition(partial_counts, n_partitions).applyInArrow(
            sum_counts, f"{corpus.ROUTING_SCHEMA}, counts binary"
        )
        groups = corpus.group_by_block(blocks, n_blocks).cogroup(
            corpus.group_by_block(totals, n_blocks)
        )
        sets = groups.applyInArrow(
            build_block_sets,
            "doc_id long, size long, shared array<long>, n_shared long, matches long, "
            "digest binary, popularity double",
        )
        return ScratchTable(sets, "shingle-sets").rows


def choose_match_counts(
    frequencies: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Choose the lowest-cost number of required prefix matches for each set.

    Each set's frequencies must be in ascending order. Every additional required match lengthens
    the prefix by one shingle. Probing a prefix costs the total length of its posting lists, and if
    m matches are required, at most one in m of those postings becomes a candidate to verify (Wang,
    Li and Feng, 2012). Costs assume that candidates are the same size as the set.
    """
    sizes = np.diff(offsets)[:, None]
    matches = np.arange(1, _MAX_PREFIX_MATCHES + 1)
    prefix_lengths = np.minimum(
        sizes - _ceil_share(sizes, 2 * threshold / (1 + threshold)) + matches, sizes
    )
    postings_cumsum = arrays.lengths_to_offsets(frequencies - 1)
    postings = (
        postings_cumsum[offsets[:-1, None] + prefix_lengths]
        - postings_cumsum[offsets[:-1, None]]
    )
    candidates = np.minimum.accumulate(postings // matches, axis=1)
    costs = postings + candidates * sizes * _VERIFICATION_COST
    return (
        np.where(matches <= _ceil_share(sizes, threshold), costs, np.inf).argmin(axis=1)
        + 1
    )


def _ceil_share(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _pack_block(block_id: int, rows: pa.Table) -> pa.RecordBatch:
    """Pack a block into one row, compressing its text so it stays compressed in the shuffle."""
    data, text_offsets = arrays.from_binary(rows["text"])
    return pa.record_batch(
        {
            "block": [block_id],
            "n_gaps": [np.count_nonzero(data <= ord(" ")) + len(rows)],
            "doc_ids": arrays.to_lists(arrays.whole(rows["doc_id"])),
            "bounds": arrays.to_lists(text_offsets),
            "text": [pa.compress(data, "zstd", asbytes=True)],
        }
    )


def _hash_shingles(
    block: pa.RecordBatch | pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    text_offsets, _ = arrays.from_lists(block["bounds"])
    data = pa.decompress(block["text"][0].as_buffer(), text_offsets[-1], "zstd")
    tokens = words.split(arrays.to_binary(data, text_offsets), words.LOWER_CASE_RULE)
    n_words = np.diff(tokens.offsets)

    # Pad non-empty texts with fewer than ``width`` words so they produce one shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    word_hashes = np.insert(tokens.hashes(), np.repeat(tokens.offsets[1:], padding), 0)
    rolling_hashes = word_hashes.copy()
    for shift in range(1, width):
        rolling_hashes *= words.GOLDEN_RATIO
        rolling_hashes[:-shift] += word_hashes[shift:]
    counts = np.maximum(n_words + padding - width + 1, 0)
    hashes = arrays.mix64(
        rolling_hashes[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(n_words + padding)[:-1], counts
            )
        ]
    )

    offsets = arrays.lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = arrays.changes(arrays.parent_indices(counts), hashes)
    return hashes[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def _hashes_to_cells(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    return (hashes % (n_partitions << _CELL_BITS)).view(np.int64)


def _build_ordered_sets(
    hashes: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> dict:
    sizes = np.diff(offsets)
    n_shared = arrays.sums(frequencies > 1, offsets)
    n_shared[n_shared < _ceil_share(sizes, threshold)] = 0
    eligible_sizes = sizes * (n_shared > 0)
    indices = arrays.concat_ranges(offsets[:-1], eligible_sizes)
    set_ids = arrays.parent_indices(eligible_sizes)
    indices = indices[arrays.stable_argsort(set_ids, frequencies[indices])]
    hashes, frequencies, offsets = (
        hashes[indices],
        frequencies[indices],
        arrays.lengths_to_offsets(eligible_sizes),
    )
    digests = (
        blake2b(doc_hashes, digest_size=16).digest()
        for doc_hashes in np.split(hashes, offsets[1:-1])
    )
    shared_hashes = hashes[frequencies > 1].view(np.int64)
    return {
        "size": sizes,
        "shared": arrays.to_lists(shared_hashes, arrays.lengths_to_offsets(n_shared)),
        "n_shared": n_shared,
        "matches": choose_match_counts(frequencies, offsets, threshold),
        "digest": pa.array(digests, pa.binary()),
        "popularity": np.bincount(set_ids, np.log(frequencies), len(sizes))
        / np.maximum(sizes, 1),
    }
