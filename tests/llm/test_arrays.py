"""Test the vectorised helpers against pure Python reference implementations."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cogledger.llm import arrays, words
from cogledger.llm.elias_fano import EliasFano
from tests.llm.support import lower_words

numbers = st.integers(0, 5) | st.integers(0, 2**20) | st.integers(0, 2**62)
no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.tuples(numbers, numbers, numbers)))
def test_stable_argsort_and_distinct_handle_any_bit_width(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert arrays.stable_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    first_indices, inverse = arrays.distinct(*columns)
    assert first_indices.tolist() == [rows.index(row) for row in sorted(set(rows))]
    assert [rows[index] for index in first_indices[inverse]] == rows


@no_deadline
@given(st.lists(st.lists(numbers, min_size=1).map(sorted)))
def test_varint_and_delta_encodings_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, lists))))
    for decoded in (
        arrays.decode_varints(arrays.encode_varints(values, offsets)),
        arrays.decode_deltas(arrays.encode_deltas(values, offsets)),
    ):
        assert [array.tolist() for array in decoded] == [
            values.tolist(),
            offsets.tolist(),
        ]


@no_deadline
@given(st.lists(st.text("aAé \n\x00.", max_size=40)))
def test_tokenization_respects_text_boundaries_and_hashes_consistently(texts):
    column = pa.array([b"sliced off", *map(str.encode, texts)], pa.binary())[1:]
    tokens = words.split(column, words.LOWER_CASE_RULE)
    expected = list(map(lower_words, texts))
    vocabulary, indices = tokens.dictionary()
    assert np.diff(tokens.offsets).tolist() == list(map(len, expected))
    assert [word.decode() for word in vocabulary.take(indices).to_pylist()] == sum(
        expected, []
    )
    assert (
        len(set(zip(indices, tokens.hashes())))
        == len(set(tokens.hashes()))
        == len(vocabulary)
    )


@no_deadline
@given(st.lists(numbers, max_size=300).map(sorted), st.lists(numbers))
def test_elias_fano_supports_random_access_and_successor_queries(values, extra_targets):
    sequence = EliasFano.encode(np.array(values, np.int64))
    targets = values + extra_targets
    assert sequence.at(np.arange(len(values))).tolist() == values
    indices, is_exact_match = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


def test_elias_fano_space_overhead_is_bounded():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert (
        8 * sum(field.nbytes for field in EliasFano.encode(values)) / len(values)
        < 10 + 5.5
    )
