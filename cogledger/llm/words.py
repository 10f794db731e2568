"""Split and hash batches of UTF-8 texts without allocating an object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cogledger.llm import arrays

_SEPARATOR_BYTE = ord(" ")
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def build_word_rule(separators: bytes, lower_case: bool) -> bytes:
    """Build a translation table for ``split``. The ``separators`` regex class must match space."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


CASE_SENSITIVE_RULE = build_word_rule(rb"[\x20\x09-\x0D]", lower_case=False)
LOWER_CASE_RULE = build_word_rule(rb"[\x20\x09-\x0D]", lower_case=True)
NO_PUNCTUATION_RULE = build_word_rule(rb"[^0-9A-Za-z\x80-\xFF]", lower_case=True)


class WordSpans(NamedTuple):
    """The words of a batch of texts as spans of ``data``, grouped by text through ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        words = arrays.to_binary(
            self.data[self.data != _SEPARATOR_BYTE],
            arrays.lengths_to_offsets(self.lengths),
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split(texts: pa.Array | pa.ChunkedArray, rule: bytes) -> WordSpans:
    """Split a binary column into word spans. The column must not contain nulls."""
    raw, text_offsets = arrays.from_binary(texts)
    data = np.frombuffer(raw.tobytes().translate(rule), np.uint8)
    in_word = data != _SEPARATOR_BYTE
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:])
    lengths -= starts - 1
    return WordSpans(data, starts, lengths, np.searchsorted(starts, text_offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each span."""
    chunks = sliding_uint64(data)
    hashes = chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_tail_chunks)
    byte_offsets = arrays.concat_ranges(1, n_tail_chunks) << 3
    tail = (
        chunks[starts[span_ids] + byte_offsets]
        & _PREFIX_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    tail = arrays.mix64(tail + byte_offsets.view(np.uint64) * GOLDEN_RATIO)
    hashes[long_spans] += arrays.sums(
        tail.view(np.int64), arrays.lengths_to_offsets(n_tail_chunks)
    ).view(np.uint64)
    return arrays.mix64(hashes)
