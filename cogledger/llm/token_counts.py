"""Greedy WordPiece token counting in linear time, without materialising the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), but stores only the
number of tokens that each failure link pops.
"""

from bisect import bisect_left
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cogledger.llm import arrays, corpus, words
from cogledger.session import broadcast_by_value

_WORD_START, _INSIDE_WORD, _STUCK = 0, 1, -1
_NUM_ROOTS = 2
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# With fewer active words than this, a vectorised step is slower than a scalar loop.
_MIN_VECTORISED_BATCH = 64


class Vocabulary(NamedTuple):
    """The word-initial and continuation pieces of a subword vocabulary."""

    initial: Iterable[str]
    continuing: Iterable[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece ``.model``, or a text file of one piece per line with ``##`` prefixes.

    SentencePiece can encode the start of a word as a standalone marker followed by a character, so
    all its single characters also count as initial pieces. Byte and control pieces are excluded.
    """
    if not path.endswith(".model"):
        lines = Path(path).read_text(encoding="utf-8").split("\n")
        continuing = [line[2:] for line in lines if line.startswith("##")]
        return Vocabulary(
            [line for line in lines if not line.startswith("##")], continuing
        )
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    initial = [piece[1:] for piece in pieces if piece.startswith("▁")]
    continuing = [piece for piece in pieces if not piece.startswith("▁")]
    return Vocabulary(
        initial + [piece for piece in continuing if len(piece) == 1], continuing
    )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's ``text``, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. Each is tokenized by greedy
    longest match; a word that cannot be tokenized counts as one unknown token. Null or empty text
    counts as 0. Rows are processed independently, so nulls, duplicates and empty input pass
    through. Existing columns with those three names are overwritten; all others are preserved.
    """
    broadcast_automaton = broadcast_by_value(
        documents.sparkSession, WordPieceAutomaton(vocabulary)
    )

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_batch(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(_COUNT_COLUMNS), len(texts)), np.int64)
        for chunk in corpus.iter_text_chunks(texts, corpus.BLOCK_BYTES):
            spans = words.split(texts[chunk], words.CASE_SENSITIVE_RULE)
            distinct_words, indices = spans.dictionary()
            token_counts = broadcast_automaton.value.count(distinct_words)[indices]
            n_unknown = arrays.sums(token_counts == 0, spans.offsets)
            n_known = arrays.sums(token_counts, spans.offsets)
            counts[:, chunk] = np.diff(spans.offsets), n_known + n_unknown, n_unknown
        return pa.StructArray.from_arrays(list(counts), _COUNT_COLUMNS)

    counts_struct = count_batch(corpus.encode_utf8("text"))
    return documents.withColumns({name: counts_struct[name] for name in _COUNT_COLUMNS})


class WordPieceAutomaton:
    """A byte trie with failure links, and separate roots for initial and continuation pieces.

    When the next byte has no edge, the longest matches so far are final. ``pops`` holds their
    count, and ``failure`` points to the state for the remaining bytes, so no backtracking is
    needed. States are numbered by depth, which also sorts ``edges`` by (parent, byte).
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = {
            (root, piece.encode())
            for root, root_pieces in enumerate(vocabulary)
            for piece in root_pieces
        }
        prefixes = {
            (root, piece[: i + 1]) for root, piece in pieces for i in range(len(piece))
        }
        states = {(_WORD_START, b""): _WORD_START, (_INSIDE_WORD, b""): _INSIDE_WORD}
        goto, failure, pops = {}, [_STUCK, _STUCK], [0, 0]
        final_pops = [_STUCK, 0]
        for root, prefix in sorted(prefixes, key=lambda state: (len(state[1]), state)):
            parent, byte = states[root, prefix[:-1]], prefix[-1]
            goto[parent, byte] = states[root, prefix] = len(states)
            if (root, prefix) in pieces:
                link, n_popped = _INSIDE_WORD, 1
            else:
                link, n_popped = failure[parent], pops[parent]
                while link != _STUCK and (link, byte) not in goto:
                    link, n_popped = failure[link], n_popped + pops[link]
                link = goto.get((link, byte), _STUCK)
            failure.append(link)
            pops.append(n_popped)
            can_end = link != _STUCK and final_pops[link] != _STUCK
            final_pops.append(n_popped + final_pops[link] if can_end else _STUCK)
        self.edges = np.array(
            [*(parent << 8 | byte for parent, byte in goto), len(states) << 8]
        )
        self.failure = np.array(failure)
        self.pops = np.array(pops)
        # For each state, the number of tokens left to pop if a word ends there.
        self.closing = np.array(final_pops)

    def count(self, word_array: pa.Array) -> np.ndarray:
        """Return each word's token count, or 0 if tokenization fails. Words must be non-empty."""
        data, offsets = arrays.from_binary(word_array)
        positions, ends = offsets[:-1].copy(), offsets[1:]
        states = np.full(len(positions), _WORD_START)
        token_counts = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        while len(active) >= _MIN_VECTORISED_BATCH:
            state = states[active]
            edge = (state << 8) | data[positions[active]]
            edge_idx = np.searchsorted(self.edges, edge)
            has_edge = self.edges[edge_idx] == edge
            token_counts[active] += np.where(has_edge, 0, self.pops[state])
            states[active] = state = np.where(
                has_edge, edge_idx + _NUM_ROOTS, self.failure[state]
            )
            positions[active] += has_edge
            active = active[(state != _STUCK) & (positions[active] < ends[active])]
        for i in active:
            states[i], n_popped = self._run(
                int(states[i]), data[positions[i] : ends[i]]
            )
            token_counts[i] += n_popped
        final_pops = self.closing[states]
        return np.where(
            (states == _STUCK) | (final_pops == _STUCK), 0, token_counts + final_pops
        )

    def _run(self, state: int, data: np.ndarray) -> tuple[int, int]:
        """Consume the rest of one word, and return the final state and number of tokens popped."""
        edges, failure, pops = map(memoryview, (self.edges, self.failure, self.pops))
        n_popped = 0
        for byte in data.tobytes():
            while (
                edges[edge_idx := bisect_left(edges, state << 8 | byte)]
                != state << 8 | byte
            ):
                state, n_popped = failure[state], n_popped + pops[state]
                if state == _STUCK:
                    return state, n_popped
            state = edge_idx + _NUM_ROOTS
        return state, n_popped
