"""Language-independent document statistics, used as features for a quality model."""

import re

import numpy as np
import pyarrow as pa

from cogledger.llm import arrays, corpus, words

# Order matters: each byte is assigned to the first class it matches.
_BYTE_CLASSES = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digits": rb"[0-9]",
    "non_ascii": rb"[\x80-\xFF]",
    "line_breaks": rb"\n",
    "spaces": rb"\s",
    "full_stops": rb"[.]",
    "commas": rb"[,;:]",
    "exclamations": rb"[!?]",
    "markup": rb"[][<>{}|=/\\_]",
    "symbols": rb".",
}
_CLASS_BY_BYTE = np.array(
    [
        [
            bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASSES.values()
        ].index(True)
        for byte in range(256)
    ]
)

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
    "commonest_word_pair",
    "repeated_lines",
    "log_words",
    "log_word_length",
)

_CHUNK_BYTES = 2**20
_SHORT_WORD, _LONG_WORD = 3, 20


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per binary text, with columns in ``STATISTIC_NAMES`` order; all 0 if empty.

    Ratios are square-root transformed to stabilise their variance.
    """
    chunk_stats = [
        _compute_chunk_statistics(texts[chunk])
        for chunk in corpus.iter_text_chunks(texts, _CHUNK_BYTES)
    ]
    return np.vstack([np.empty((0, len(STATISTIC_NAMES))), *chunk_stats])


def _compute_chunk_statistics(texts: pa.Array) -> np.ndarray:
    data, text_offsets = arrays.from_binary(texts)
    n_bytes = np.diff(text_offsets)
    n_classes = len(_BYTE_CLASSES)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, n_bytes) + _CLASS_BY_BYTE[data]
    )
    class_counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    spans = words.split(texts, words.LOWER_CASE_RULE)
    hashes = spans.hashes()
    n_words = np.diff(spans.offsets)
    prev_hashes = np.where(
        arrays.changes(arrays.parent_indices(n_words)), 0, np.roll(hashes, 1)
    )
    word_masks = (
        spans.lengths <= _SHORT_WORD,
        spans.lengths >= _LONG_WORD,
        hashes == prev_hashes,
    )
    word_counts = [
        *(arrays.sums(mask, spans.offsets) for mask in word_masks),
        *_count_repeats(hashes, n_words),
        *_count_repeats(arrays.mix64(prev_hashes) + hashes, n_words),
    ]

    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, text_offsets)
    n_lines = np.diff(np.searchsorted(line_offsets, text_offsets))
    repeated_lines, _ = _count_repeats(
        words.hash_spans(data, line_offsets[:-1], np.diff(line_offsets)), n_lines
    )

    ratios = [
        *(class_counts.T / np.maximum(n_bytes, 1)),
        *(word_counts / np.maximum(n_words, 1)),
        repeated_lines / np.maximum(n_lines, 1),
    ]
    mean_word_length = arrays.sums(spans.lengths, spans.offsets) / np.maximum(
        n_words, 1
    )
    return np.column_stack(
        [*np.sqrt(ratios), np.log1p(n_words), np.log1p(mean_word_length)]
    )


def _count_repeats(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the duplicates in each list, both in total and of its most frequent value."""
    list_bits = len(lengths).bit_length()
    list_ids = arrays.parent_indices(lengths)
    keys = np.sort((list_ids.view(np.uint64) << 64 - list_bits) | (hashes >> list_bits))
    run_offsets = arrays.run_offsets(keys)
    list_ids = list_ids[run_offsets[:-1]]
    repeats = np.diff(run_offsets) - 1
    max_repeats = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_repeats, list_ids, repeats)
    return np.bincount(list_ids, repeats, len(lengths)), max_repeats
