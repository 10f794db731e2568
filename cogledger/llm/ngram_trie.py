"""Store one shard of a trigram model as a single-file Elias-Fano trie (Pibiri and Venturini, 2017)."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from tempfile import NamedTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from cogledger.llm import arrays
from cogledger.llm.elias_fano import EliasFano

ABSENT_CODE = 255

# Probabilities are quantised to one byte, using this step size in log10 space.
LOG_STEP = 1 / 16
PROBABILITY_BY_CODE = np.append(10 ** (-LOG_STEP * np.arange(ABSENT_CODE)), 0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to its nearest code in the log-scale codebook shared by all shards."""
    steps = (
        -np.log10(np.maximum(probabilities, PROBABILITY_BY_CODE[ABSENT_CODE - 1]))
        / LOG_STEP
    )
    return np.where(probabilities > 0, np.rint(steps), ABSENT_CODE).astype(np.uint8)


class Level(NamedTuple):
    """One trie level. The children of parent i span ``pointers[i]`` to ``pointers[i + 1]``.

    Each child's word id is offset by the last stored value of the preceding context. This makes
    ``words`` a single monotonically increasing sequence, which starts with a sentinel 0.
    """

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def encode(cls, pointers: np.ndarray, word_ids: np.ndarray) -> "Level":
        child_counts = np.diff(pointers)
        bases = arrays.lengths_to_offsets(
            np.append(0, word_ids + 1)[pointers[1:]] * (child_counts > 0)
        )[:-1]
        monotonic_ids = np.append(0, np.repeat(bases, child_counts) + word_ids + 1)
        return cls(EliasFano.encode(pointers), EliasFano.encode(monotonic_ids))

    def children(self, nodes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child index for each (node, word) pair, or -1 if absent or the node is -1."""
        # Deduplicate consecutive queries, which are common in sorted input.
        is_run_start = arrays.changes(nodes, word_ids)
        nodes = nodes[is_run_start]
        word_ids = word_ids[is_run_start]
        valid_idx = np.flatnonzero(nodes >= 0)
        offsets = arrays.run_offsets(nodes[valid_idx])
        contexts = nodes[valid_idx[offsets[:-1]]]
        query_counts = np.diff(offsets)
        bases = self.words.at(self.pointers.at(contexts))
        ends = self.pointers.at(contexts + 1)
        positions, is_match = self.words.successor(
            bases.repeat(query_counts) + word_ids[valid_idx] + 1
        )
        child_idx = np.full(len(nodes), -1)
        child_idx[valid_idx] = (
            positions * (is_match & (positions <= ends.repeat(query_counts))) - 1
        )
        return child_idx[np.cumsum(is_run_start) - 1]


class TrigramTrie(NamedTuple):
    """A three-level trie with three code arrays, each ending in the default code for a missing node.

    A bigram node stores its smoothed probability and its back-off weight as a context. A trigram node
    stores its discounted probability, which is added to the backed-off bigram probability.
    """

    levels: list[Level]
    codes: list[np.ndarray]

    @classmethod
    def encode(
        cls, trigrams: list[np.ndarray], probabilities: list[np.ndarray]
    ) -> "TrigramTrie":
        """Build a trie from sorted, distinct trigrams and the three probability arrays in node order."""
        levels = []
        parent_offsets = np.array([0, len(trigrams[0])])
        for depth, word_ids in enumerate(trigrams, 1):
            offsets = arrays.run_offsets(*trigrams[:depth])
            levels.append(
                Level.encode(
                    np.searchsorted(offsets, parent_offsets), word_ids[offsets[:-1]]
                )
            )
            parent_offsets = offsets
        return cls(
            levels,
            [quantise(np.append(*pair)) for pair in zip(probabilities, (0, 1, 0))],
        )

    def look_up(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        """Return one row per trigram with its bigram, back-off and discounted probability codes."""
        unigram_nodes = self.levels[0].children(np.zeros_like(first), first)
        bigram_nodes = self.levels[1].children(unigram_nodes, second)
        nodes = bigram_nodes, bigram_nodes, self.levels[2].children(bigram_nodes, third)
        return np.column_stack(
            [codes[node_idx] for codes, node_idx in zip(self.codes, nodes)]
        )

    def save(self, uri: str) -> None:
        """Write the trie as an Arrow file, using a temporary file and rename so task retries are safe."""
        fields = [
            field for level in self.levels for sequence in level for field in sequence
        ]
        columns = [arrays.to_lists(field) for field in (*fields, *self.codes)]
        batch = pa.record_batch(columns, list(map(str, range(len(columns)))))
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write(batch)
        fs.move(temp_path, path)


@contextmanager
def mapped_trie(uri: str) -> Iterator[TrigramTrie]:
    """Memory-map a saved trie, first downloading it to a temporary file if it is on a remote filesystem."""
    fs, path = FileSystem.from_uri(uri)
    with ExitStack() as stack:
        if not isinstance(fs, LocalFileSystem):
            temp_file = stack.enter_context(NamedTemporaryFile())
            stack.enter_context(fs.open_input_file(path)).download(temp_file.name)
            path = temp_file.name
        batch = pa.ipc.open_file(stack.enter_context(pa.memory_map(path))).get_batch(0)
        fields = (column.values.to_numpy() for column in batch.columns)

        def read_sequence() -> EliasFano:
            return EliasFano(*(next(fields) for _ in EliasFano._fields))

        levels = [Level(read_sequence(), read_sequence()) for _ in range(3)]
        yield TrigramTrie(levels, list(fields))
