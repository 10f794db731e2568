"""Exact substring deduplication: remove long byte strings that occurred earlier in a corpus."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger import settings
from cogledger.llm import arrays, corpus, words
from cogledger.llm.suffix_index import PREFIX_BYTES, SuffixIndex
from cogledger.operators.sizing import checkpoint_with_size, split_by_size
from cogledger.sources.scratch import ScratchTable

_PIECES_PER_TASK = 150_000
_CHUNK_BYTES = 2**21
_SPAN_SCHEMA = "doc_id long, start long, end long"


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 100, n_batches: int = 5
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or at an earlier offset in the same text, including
    overlapping occurrences. Substrings never cross documents and are matched against the original
    input. Documents are added to a ``SuffixIndex`` in ``n_batches`` batches of ascending ids; the
    batching does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal byte spans ``[start, end)``) and
    ``kept``, which is binary because a span may end inside a UTF-8 character. Null text is treated
    as empty, texts shorter than ``min_length`` are unchanged, and long texts are not truncated.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Other columns are ignored, and empty input returns no rows.
    """
    texts = corpus.get_unique_texts(documents)
    index = SuffixIndex(min_length)
    matches = reduce(
        DataFrame.union, map(index.add, _split_by_id_range(texts, n_batches))
    )
    index.drop()
    return remove_spans(texts, repeated_spans(texts, matches, min_length))


def repeated_spans(texts: DataFrame, matches: DataFrame, min_length: int) -> DataFrame:
    """Convert ``SuffixIndex`` matches into the byte spans that duplicate earlier text.

    ``texts`` must contain every document referenced by ``matches``. Partial matches are verified
    byte by byte: in one task per prefix, or window by window for skewed prefixes.
    """
    end = (F.col("start") + F.col("length")).alias("end")
    full_spans = matches.filter("repeated").select("doc_id", "start", end)
    candidate_ranges = F.collect_set(F.struct("start", "length", "lead")).alias(
        "reaches"
    )
    candidates = matches.filter("NOT repeated").groupBy("doc_id").agg(candidate_ranges)

    def extract_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extract_pieces(batch)

    def compare_pieces(pieces: pa.Table) -> pa.Table:
        return _find_repeated_windows(pieces, min_length)

    candidate_ids = checkpoint_with_size(
        matches.filter("NOT repeated").select("doc_id").distinct()
    )
    if candidate_ids.fits_broadcast:
        texts = texts.join(candidate_ids.join_side(), "doc_id", "left_semi")
    extracted = texts.join(candidates.hint("shuffle_hash"), "doc_id").mapInArrow(
        extract_partition_pieces,
        "prefix long, doc_id long, start int, lead int, piece binary",
    )
    with ScratchTable(extracted, "reaches") as pieces:
        non_skewed, skewed = split_by_size(pieces, ["prefix"], settings.GROUP_ROWS)
        n_partitions = corpus.choose_partition_count(
            texts.sparkSession, pieces.count(), _PIECES_PER_TASK
        )
        groups = corpus.group_by_partition(
            non_skewed, n_partitions, F.pmod("prefix", F.lit(n_partitions))
        )
        partial_spans = groups.applyInArrow(compare_pieces, _SPAN_SCHEMA)
        if skewed is not None:
            partial_spans = partial_spans.union(
                _find_later_occurrences(skewed, min_length)
            )
        return ScratchTable(partial_spans, "repeated-spans").rows.union(full_spans)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's spans and remove the bytes they cover."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    def remove_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in corpus.iter_text_chunks(batch["text"], _CHUNK_BYTES):
                yield _remove_batch_spans(batch[chunk])

    return texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        remove_partition_spans,
        "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
    )


def _split_by_id_range(texts: DataFrame, n_ranges: int) -> Iterator[DataFrame]:
    fractions = [i / n_ranges for i in range(1, n_ranges + 1)]
    ((quantiles,),) = texts.select(F.percentile_approx("doc_id", fractions)).collect()
    for upper_bound in sorted(set((quantiles or [])[:-1])):
        yield texts.filter(F.col("doc_id") <= upper_bound)
        texts = texts.filter(F.col("doc_id") > upper_bound)
    yield texts


def _fields(struct_lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    rows = arrays.parent_indices(struct_lists.value_lengths().fill_null(0).to_numpy())
    return [rows, *(field.to_numpy() for field in struct_lists.flatten().flatten())]


def _extract_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, text_offsets = arrays.from_binary(batch["text"])
    rows, starts, lengths, leads = _fields(batch["reaches"])
    for chunk in arrays.lots(lengths, _CHUNK_BYTES):
        pieces = data[
            arrays.concat_ranges(
                text_offsets[rows[chunk]] + starts[chunk], lengths[chunk]
            )
        ]
        offsets = arrays.lengths_to_offsets(lengths[chunk])
        suffix_starts = offsets[:-1] + leads[chunk]
        prefix_hashes = words.hash_spans(
            pieces, suffix_starts, np.full(len(suffix_starts), PREFIX_BYTES)
        )
        yield pa.record_batch(
            {
                "prefix": prefix_hashes.view(np.int64),
                "doc_id": batch["doc_id"].take(rows[chunk]),
                "start": starts[chunk],
                "lead": leads[chunk],
                "piece": arrays.to_binary(pieces, offsets),
            }
        )


def _find_repeated_windows(pieces: pa.Table, min_length: int) -> pa.Table:
    """Find windows that duplicate an earlier one.

    Identical windows sample their suffix at the same offset (``lead``), so each offset is compared
    separately.
    """
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = arrays.from_binary(pieces["piece"])
    leads = pieces["lead"].to_numpy()
    max_shifts = np.diff(offsets) - min_length
    is_repeated = np.zeros((len(pieces), max_shifts.max() + 2), bool)
    for lead in range(leads.max() + 1):
        rows = np.flatnonzero((leads >= lead) & (leads - lead <= max_shifts))
        shifts = leads[rows] - lead
        windows = sliding_window_view(data, min_length)[offsets[rows] + shifts]
        windows = arrays.to_binary(
            windows.ravel(), np.arange(len(rows) + 1) * min_length
        )
        codes = windows.dictionary_encode().indices.to_numpy()
        is_repeated[rows, shifts] = ~arrays.changes(np.maximum.accumulate(codes))
    rows, edges = np.nonzero(np.diff(is_repeated, axis=1, prepend=False))
    edges = edges + pieces["start"].to_numpy()[rows]
    doc_ids = pieces["doc_id"].take(rows[::2])
    return pa.table(
        {"doc_id": doc_ids, "start": edges[::2], "end": edges[1::2] + min_length - 1}
    )


def _find_later_occurrences(pieces: DataFrame, min_length: int) -> DataFrame:
    shift = F.explode(F.sequence(F.lit(0), F.length("piece") - min_length))
    windows = pieces.withColumn("shift", shift).select(
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
        F.substring("piece", F.col("shift") + 1, min_length).alias("bytes"),
    )
    first_occurrences = windows.groupBy("bytes").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    duplicates = windows.join(
        first_occurrences.select("first.*"), ["doc_id", "start"], "left_anti"
    )
    return duplicates.select(
        "doc_id", "start", (F.col("start") + min_length).alias("end")
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, text_offsets = arrays.from_binary(batch["text"])
    rows, starts, ends = arrays.merge_spans(*_fields(batch["spans"]), touching=True)
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    edges = (np.column_stack([starts, ends]) + text_offsets[rows, None]).ravel()
    run_lengths = np.diff(edges, prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(text_offsets),
            "removed": arrays.to_lists(spans, span_offsets),
            "kept": arrays.to_binary(
                kept_bytes,
                text_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
