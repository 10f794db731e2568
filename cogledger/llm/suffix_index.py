"""A log-structured index of sparse suffix arrays, for finding long repeats incrementally.

Every window of ``min_length`` bytes selects one suffix that starts inside it, its minimiser. The
choice depends only on content, so equal windows select equal suffixes and only those need to be
indexed: about one in forty. The windows that select a suffix are consecutive, and the text that
they cover is its *span*.

A level is a table of pages of suffix entries, sorted by their first 24 bytes and then by a digest
of their span. Levels are merged in evenly sized range partitions, so frequent passages cause no
skew.

The larger the corpus, the more suffixes share a 24-byte prefix by chance. However, at least half of
a window's remaining bytes lie on one side of that prefix, so two spans are candidate matches only
if such a *flank* is also equal.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus, words
from cogledger.sources.scratch import ScratchTable
from cogledger.sources.store import Commit, Store

PREFIX_BYTES = 24

# The span is ``length`` bytes from ``start``, and the suffix begins ``lead`` bytes into it. Numbers
# are big-endian and the sign bit of ids is flipped, so entries can be sorted as raw bytes.
_ENTRY_DTYPE = np.dtype(
    [
        ("prefix", np.uint64, PREFIX_BYTES // 8),
        ("digest", np.uint64),
        ("doc_id", ">i8"),
        ("start", ">i4"),
        ("length", ">i4"),
        ("lead", ">i4"),
        ("flanks", np.uint16, 2),
    ]
)
_ENTRY_BYTES_DTYPE = np.dtype(f"S{_ENTRY_DTYPE.itemsize}")
_SIGN_BIT = np.iinfo(np.int64).min
_KNOWN_REPEAT = -1

_PAGE_SCHEMA = "size long, entries binary, ends binary, samples array<binary>"
_PIECE_SCHEMA = "run int, size long, entries binary, part long"
_MATCH_SCHEMA = "doc_id long, start int, length int, lead int, repeated boolean"
# Avoid a power of two, which would cause cache conflicts between a page's byte planes.
_ENTRIES_PER_PAGE = 2**14 + 64
_SAMPLE_STEP = 256

# Sample size for choosing range bounds: a target per range, and a cap on the total.
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 2**20

_WINDOW_BATCH_SIZE = 2**17
_POSITION_BITS = 18
_ODD_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# A level is merged with all newer suffixes unless it outnumbers them by more than this factor.
_LEVEL_GROWTH_FACTOR = 1.5


class Level(NamedTuple):
    """Pages holding ``size`` suffixes, plus the matches of the most recently merged batch."""

    rows: DataFrame
    size: int
    scratch: ScratchTable | None

    @classmethod
    def of(cls, rows: DataFrame, scratch: ScratchTable | None = None) -> "Level":
        return cls(rows, rows.select(F.sum("size")).first()[0] or 0, scratch)

    @classmethod
    def write(cls, pages: DataFrame) -> "Level":
        table = ScratchTable(pages, "suffix-level")
        return cls.of(table.rows, table)

    @property
    def matches(self) -> DataFrame:
        return self.rows.filter("size IS NULL").drop(
            "size", "entries", "ends", "samples"
        )

    def drop(self) -> None:
        if self.scratch:
            self.scratch.drop()


class SuffixIndex:
    """An incremental suffix index of geometrically sized levels, ordered oldest first.

    After n batches there are about log n levels, and a suffix has been rewritten about log n times.
    Only the first occurrence of a span is stored, so duplicates do not grow the index.
    """

    def __init__(self, min_length: int = 100, entries_per_task: int = 500_000):
        if not PREFIX_BYTES <= min_length <= _WINDOW_BATCH_SIZE:
            raise ValueError(
                f"min_length must lie between {PREFIX_BYTES} and {_WINDOW_BATCH_SIZE}"
            )
        self.min_length = min_length
        self.entries_per_task = entries_per_task
        self.levels: list[Level] = []

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch of new ``doc_id`` and binary ``text`` rows, and return its long matches.

        Builds a suffix array per block, merges these with all levels, and compares adjacent entries
        in one scan. The same scan writes the batch's level, compacted with levels of similar size.

        A match is a span (``doc_id``, ``start``, ``length``, ``lead``) from this or an older batch.
        If ``repeated`` is true, the whole span occurs earlier. Otherwise it may share windows with
        another span, and ``repeats.repeated_spans`` determines which of its windows occur earlier.
        """
        min_length = self.min_length

        def sort_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, rows in corpus.blocks(batches, corpus.BLOCK_BYTES):
                entries = np.concatenate(
                    [
                        np.empty(0, _ENTRY_BYTES_DTYPE),
                        *_iter_suffix_entries(rows, min_length),
                    ]
                )
                yield from _build_pages(np.sort(entries)).to_batches()

        runs = [
            *self.levels,
            Level.write(texts.mapInArrow(sort_suffixes, _PAGE_SCHEMA)),
        ]
        n_retained = len(self.levels)
        sizes = [run.size for run in runs]
        while n_retained and sizes[n_retained - 1] <= _LEVEL_GROWTH_FACTOR * sum(
            sizes[n_retained:]
        ):
            n_retained -= 1
        merged = self._write_level(self._merge_scan(runs, n_retained), n_retained)
        for run in runs[n_retained:]:
            run.drop()
        self.levels[n_retained:] = [merged]
        return ScratchTable(merged.matches, "long-matches").rows

    def drop(self) -> None:
        """Drop the temporary levels. Previously returned matches remain readable."""
        while self.levels and self.levels[-1].scratch:
            self.levels.pop().drop()

    def _write_level(self, rows: DataFrame, n_retained: int) -> Level:
        """Write the level that replaces all but the oldest ``n_retained`` levels."""
        return Level.write(rows)

    def _merge_scan(self, runs: list[Level], n_retained: int) -> DataFrame:
        """Return the last run's matches and the merged pages of ``runs[n_retained:]``."""
        latest_run = len(runs) - 1
        tagged_runs = (
            run.rows.withColumn("run", F.lit(i)) for i, run in enumerate(runs)
        )
        pages = (
            rows.select("run", "size", "entries", "ends", "samples")
            for rows in tagged_runs
        )
        pages = reduce(DataFrame.union, pages).filter("size > 0")
        bounds = _compute_range_bounds(
            pages, sum(run.size for run in runs), self.entries_per_task
        )
        broadcast_bounds = pages.sparkSession.sparkContext.broadcast(bounds)

        def route_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _route_page(page, broadcast_bounds.value)
                for page in corpus.iter_single_rows(batches)
            )

        def merge_and_scan(pieces: pa.Table) -> pa.Table:
            entries = np.concatenate(
                list(map(_decompress_entries, pieces["entries"], pieces["size"]))
            )
            run_ids = pieces["run"].to_numpy().repeat(pieces["size"].to_numpy())
            # The stable sort detects the presorted pieces and only has to merge them.
            order = np.argsort(entries, kind="stable")
            entries = entries.take(order)
            run_ids = run_ids[order]
            return _scan_range(entries, run_ids == latest_run, run_ids >= n_retained)

        routed = pages.drop("samples").mapInArrow(route_pages, _PIECE_SCHEMA)
        ranges = corpus.group_by_partition(routed, len(bounds) + 1)
        return ranges.applyInArrow(merge_and_scan, f"{_PAGE_SCHEMA}, {_MATCH_SCHEMA}")


class StoredSuffixIndex(SuffixIndex):
    """A suffix index persisted to a folder, so that later runs can match batches against it.

    Each batch is one atomic commit: an interrupted run leaves the levels unchanged, and the second
    of two concurrent runs fails. A missing folder is an empty index, and each ``min_length`` has a
    separate index. Levels replaced by a merge remain in the folder but are not read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 100,
        entries_per_task: int = 500_000,
    ):
        super().__init__(min_length, entries_per_task)
        schemas = {"levels": f"{_PAGE_SCHEMA}, {_MATCH_SCHEMA}"}
        self._store = Store(spark, f"{folder}/windows-of-{min_length}", schemas)
        self._n_batches = self._store.version()
        self.levels = [
            self._read_level(commit) for commit in self._store.live_commits()
        ]
        if (
            self.levels
            and self.levels[0].rows.filter("size > 0 AND ends IS NULL").count()
        ):
            raise ValueError(
                f"{folder} holds an index of an older format; build it anew"
            )

    @property
    def n_batches(self) -> int:
        """The number of committed batches. Resume from here: a re-added batch matches itself."""
        return self._n_batches

    def _write_level(self, rows: DataFrame, n_retained: int) -> Level:
        with self._store.transaction(keep=n_retained) as txn:
            if self._store.version() != self._n_batches:
                raise RuntimeError(
                    "another run has added a batch; open the index again"
                )
            txn.write(levels=rows)
        self._n_batches += 1
        return self._read_level(txn.commit)

    def _read_level(self, commit: Commit) -> Level:
        return Level.of(self._store.written("levels", [commit]).drop("commit"))


def _compute_range_bounds(
    pages: DataFrame, n_entries: int, entries_per_range: int
) -> np.ndarray:
    n_ranges = corpus.choose_partition_count(
        pages.sparkSession, n_entries, entries_per_range
    )
    sample_size = min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)
    fraction = min(sample_size * _SAMPLE_STEP / max(n_entries, 1), 1.0)
    samples = pages.select(F.explode("samples")).sample(fraction, seed=0).toArrow()
    samples = np.sort(_unpack_entries(samples.column(0)))
    step = max(len(samples) // n_ranges, 1)
    return samples[step::step].copy()


def _build_pages(entries: np.ndarray) -> pa.Table:
    offsets = np.append(np.arange(0, len(entries), _ENTRIES_PER_PAGE), len(entries))
    samples = entries[_SAMPLE_STEP - 1 :: _SAMPLE_STEP].copy()
    samples = _pack_entries(samples, np.arange(len(samples) + 1))
    samples = arrays.to_lists(samples, offsets // _SAMPLE_STEP)
    endpoints = entries[np.column_stack([offsets[:-1], offsets[1:] - 1]).ravel()]
    endpoints = _pack_entries(endpoints, 2 * np.arange(len(offsets)))
    columns = [
        np.diff(offsets),
        _compress_entries(entries, offsets),
        endpoints,
        samples,
    ]
    return pa.table(columns, ["size", "entries", "ends", "samples"])


def _route_page(page: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    """Split a page into one row per range it overlaps. Most level pages skip decompression."""
    first, last = np.searchsorted(bounds, _unpack_entries(page["ends"]))
    if first == last:
        sizes = page["size"]
        pieces = page["entries"]
        partition_ids = np.array([first])
    else:
        entries = _decompress_entries(page["entries"][0], page["size"][0])
        split_points = np.searchsorted(entries, bounds[first:last], "right")
        sizes = np.diff(split_points, prepend=0, append=len(entries))
        partition_ids = first + np.flatnonzero(sizes)
        sizes = sizes[sizes > 0]
        pieces = _compress_entries(entries, arrays.lengths_to_offsets(sizes))
    columns = [pa.repeat(page["run"][0], len(sizes)), sizes, pieces, partition_ids]
    return pa.record_batch(columns, ["run", "size", "entries", "part"])


def _compress_entries(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each slice of entries as byte planes, since adjacent entries share many bytes."""
    rows = entries.view(np.uint8).reshape(-1, _ENTRY_BYTES_DTYPE.itemsize)
    codec = pa.Codec("zstd", 1)
    planes = (
        np.ascontiguousarray(rows[start:end].T) for start, end in pairwise(offsets)
    )
    return pa.array(
        [codec.compress(data.ravel(), asbytes=True) for data in planes], pa.binary()
    )


def _decompress_entries(data: pa.Scalar, size: pa.Scalar) -> np.ndarray:
    planes = pa.decompress(
        data.as_buffer(), size.as_py() * _ENTRY_BYTES_DTYPE.itemsize, "zstd"
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(_ENTRY_BYTES_DTYPE.itemsize, -1)
        .T.ravel()
        .view(_ENTRY_BYTES_DTYPE)
    )


def _pack_entries(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.to_binary(
        entries.view(np.uint8), offsets * _ENTRY_BYTES_DTYPE.itemsize
    )


def _unpack_entries(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.from_binary(column)[0].view(_ENTRY_BYTES_DTYPE)


def _iter_suffix_entries(rows: pa.Table, min_length: int) -> Iterator[np.ndarray]:
    """Yield the suffix entries of the texts, processing a bounded chunk of bytes at a time."""
    (data, text_offsets), doc_ids = (
        arrays.from_binary(rows["text"]),
        rows["doc_id"].to_numpy(),
    )
    breaks = np.union1d(text_offsets, text_offsets - min_length + 1)
    for chunk_start in range(0, len(data) - min_length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + min_length - 1]
        minimisers = _find_minimisers(chunk, min_length)
        chunk_breaks = breaks[
            slice(
                *np.searchsorted(breaks, [chunk_start, chunk_start + len(minimisers)])
            )
        ]
        is_span_start = arrays.changes(minimisers)
        is_span_start[chunk_breaks - chunk_start] = True
        starts = np.flatnonzero(is_span_start)
        ends = np.append(starts[1:], len(minimisers)) + min_length - 1
        text_indices = np.searchsorted(text_offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + ends <= text_offsets[text_indices + 1]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        text_indices = text_indices[in_bounds]
        digests = words.hash_spans(chunk, starts, ends - starts)

        # Periodic text yields consecutive identical spans. Extend the second to cover the rest.
        is_repeat = ~arrays.changes(text_indices, digests)
        keep_mask = ~(is_repeat & np.roll(is_repeat, 1))
        starts = starts[keep_mask]
        ends = ends[np.roll(keep_mask, -1)]
        text_indices = text_indices[keep_mask]

        prefixes = sliding_window_view(chunk, PREFIX_BYTES)[minimisers[starts]]
        entries = np.empty(len(starts), _ENTRY_DTYPE)
        entries["prefix"], entries["digest"] = (
            prefixes.view(np.uint64),
            digests[keep_mask],
        )
        entries["doc_id"] = doc_ids[text_indices] ^ _SIGN_BIT
        entries["start"], entries["length"] = (
            chunk_start + starts - text_offsets[text_indices],
            ends - starts,
        )
        entries["lead"] = np.where(
            is_repeat[keep_mask], _KNOWN_REPEAT, minimisers[starts] - starts
        )
        entries["flanks"] = _hash_flanks(
            chunk, starts, minimisers[starts], ends, min_length
        )
        yield entries.view(_ENTRY_BYTES_DTYPE)


def _hash_flanks(
    data: np.ndarray,
    starts: np.ndarray,
    suffix_starts: np.ndarray,
    ends: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return 16-bit hashes of bytes from each span's left and right flanks; 0 if incomplete."""
    chunks = words.sliding_uint64(data)
    width = (min_length - PREFIX_BYTES) // 2

    def hash_flank(outer_pos: np.ndarray, inner_pos: np.ndarray) -> np.ndarray:
        outer, inner = (
            chunks[pos.clip(0, len(data))] for pos in (outer_pos, inner_pos)
        )
        hashes = np.maximum(arrays.mix64(arrays.mix64(outer) + inner) >> 48, 1)
        return hashes * ((outer_pos >= starts) & (outer_pos + 8 <= ends))

    prefix_tails = suffix_starts + PREFIX_BYTES - 8
    left = hash_flank(suffix_starts - width, suffix_starts - width // 2)
    return np.column_stack(
        [left, hash_flank(prefix_tails + width, prefix_tails + width // 2)]
    )


def _find_minimisers(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the leftmost position in each window whose next ``PREFIX_BYTES`` bytes hash lowest."""
    chunks = np.ascontiguousarray(words.sliding_uint64(data))
    n_positions = len(data) - PREFIX_BYTES + 1
    hashes = np.zeros(n_positions, np.uint64)
    for i, multiplier in enumerate(_ODD_MULTIPLIERS):
        hashes += chunks[8 * i : 8 * i + n_positions] * multiplier
    minima = (hashes >> 32 + _POSITION_BITS).astype(np.uint32) << _POSITION_BITS
    minima |= np.arange(n_positions, dtype=np.uint32)
    n_covered = 1
    n_candidates = min_length - PREFIX_BYTES + 1
    while step := min(n_covered, n_candidates - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return minima & (1 << _POSITION_BITS) - 1


def _scan_range(
    packed: np.ndarray, is_new: np.ndarray, should_merge: np.ndarray
) -> pa.Table:
    """Compare adjacent entries in a sorted range, and return its pages and matches in one table."""
    entries = packed.view(_ENTRY_DTYPE)
    is_new_prefix = arrays.changes(*entries["prefix"].T)
    is_first = (is_new_prefix | arrays.changes(entries["digest"])) & (
        entries["lead"] != _KNOWN_REPEAT
    )
    offsets = np.append(np.flatnonzero(is_new_prefix), len(is_new_prefix))
    is_shared = (arrays.sums(is_first, offsets) > 1) & (
        arrays.sums(is_first & is_new, offsets) > 0
    )
    candidates = np.flatnonzero(is_first & is_shared.repeat(np.diff(offsets)))
    is_match = ~is_first
    prefix_ids = np.cumsum(is_new_prefix)[candidates]
    for flanks in entries["flanks"][candidates].T:
        _, group_ids = arrays.distinct(prefix_ids, flanks)
        has_match = (np.bincount(group_ids) > 1) & (
            np.bincount(group_ids, is_new[candidates]) > 0
        )
        is_match[candidates[has_match[group_ids] & (flanks > 0)]] = True
    # The first and last prefix groups may continue in adjacent ranges.
    is_match[: offsets[1]] = is_match[offsets[-2] :] = True

    matched_entries = packed[is_match].view(_ENTRY_DTYPE)
    matches = {
        "doc_id": matched_entries["doc_id"] ^ _SIGN_BIT,
        **{
            name: matched_entries[name].astype(np.int32)
            for name in ("start", "length", "lead")
        },
        "repeated": ~is_first[is_match],
    }
    tables = _build_pages(packed[is_first & should_merge]), pa.table(matches)
    return pa.concat_tables(tables, promote_options="default")
