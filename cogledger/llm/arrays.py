"""Vectorised NumPy and Arrow helpers shared by the operators' tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) ^ (values.view(np.uint64) >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. An empty list sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def lots(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``, or a single element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers lexicographically.

    Sorting plain integers is many times faster than an indirect sort, so this is an LSD radix sort
    that packs as many key bits as fit above the row index on each pass.
    """
    row_indices = np.arange(len(columns[0]))
    row_bits = len(row_indices).bit_length()
    order = None
    for key in _iter_radix_digits(columns, 63 - row_bits):
        packed = (key if order is None else key[order]) << row_bits
        packed |= row_indices
        packed.sort()
        packed &= (1 << row_bits) - 1
        order = packed if order is None else order[packed]
    return row_indices if order is None else order


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row in sorted order, and the inverse indices."""
    order = stable_argsort(*columns)
    is_first = changes(*(column[order] for column in columns))
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, touching: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping spans within each group, and adjacent ones too if ``touching`` is set."""
    order = stable_argsort(groups, starts)
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = groups * (int(ends.max(initial=0)) + 1)
    running_max_end = np.maximum.accumulate(ends + group_offsets) - group_offsets
    is_new_span = changes(groups)
    is_new_span[1:] |= starts[1:] >= running_max_end[:-1] + touching
    return (
        groups[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Combine chunks into one array. Skip empty chunks, which the JVM sends without offsets."""
    chunks = list(
        filter(len, [column] if isinstance(column, pa.Array) else column.chunks)
    )
    return (
        chunks[0]
        if len(chunks) == 1
        else pa.concat_arrays([pa.array([], column.type), *chunks])
    )


def to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build a list column from values and offsets. Without offsets, it holds a single list."""
    offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column without nulls."""
    column = whole(column)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(column.value_lengths().to_numpy())


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a binary column without nulls."""
    column = whole(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode lists of non-negative integers as a binary column of varints (seven bits per byte)."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    positions = lengths_to_offsets(sizes)
    data = np.empty(positions[-1], np.uint8)
    byte_offsets = positions[[0, -1] if offsets is None else offsets]
    positions = positions[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return to_binary(data, byte_offsets)


def decode_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into values and offsets."""
    data, byte_offsets = from_binary(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return values, np.searchsorted(ends, byte_offsets)


def encode_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode ascending lists as varints. No list may be empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_varints(deltas, offsets)


def decode_deltas(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_deltas`` into values and offsets."""
    deltas, offsets = decode_varints(column)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def _iter_radix_digits(
    columns: tuple[np.ndarray, ...], width: int
) -> Iterator[np.ndarray]:
    """Split the columns' concatenated bits into ``width``-bit digits, least significant first."""
    digit, used_bits = 0, 0
    for column in reversed(columns):
        column, bits = (
            column.astype(np.int64, copy=False),
            int(column.max(initial=0)).bit_length(),
        )
        while used_bits + bits > width:
            free_bits = width - used_bits
            yield digit | ((column & ((1 << free_bits) - 1)) << used_bits)
            digit = 0
            used_bits = 0
            column = column >> free_bits
            bits = bits - free_bits
        digit = digit | (column << used_bits) if used_bits else column
        used_bits = used_bits + bits
    if used_bits:
        yield digit
