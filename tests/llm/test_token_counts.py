import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from cogledger.llm.token_counts import (
    WordPieceAutomaton,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import edge_case_rows, documents, random_words

pieces = st.sets(st.text("abé", max_size=4), max_size=25)


def greedy_token_count(word, vocabulary):
    count, offset = 0, 0
    while offset < len(word):
        matches = [
            piece
            for piece in vocabulary[count > 0]
            if piece and word.startswith(piece, offset)
        ]
        if not matches:
            return 0
        count, offset = count + 1, offset + max(map(len, matches))
    return count


@settings(deadline=None, max_examples=200)
@given(
    pieces,
    pieces,
    st.lists(st.text("abé", min_size=1, max_size=14)),
    st.sampled_from([1, 40]),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words, n_repeats
):
    vocabulary = Vocabulary(initial_pieces, continuation_pieces)
    counts = WordPieceAutomaton(vocabulary).count(
        pa.array(words * n_repeats, pa.string())
    )
    assert (
        counts.tolist()
        == [greedy_token_count(word, vocabulary) for word in words] * n_repeats
    )


def test_counts_match_wordpiece_tokenizer_on_public_vocabulary():
    initial_pieces, continuation_pieces = read_vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    vocab_tokens = {
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    }
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(vocab_tokens)},
        unk_token="[UNK]",
    )
    words = [*random_words(3000, 0), "Unbelievably,", "größer", "\U000e0101"]
    expected = [[token.value for token in tokenizer.tokenize(word)] for word in words]
    counts = WordPieceAutomaton(Vocabulary(initial_pieces, continuation_pieces)).count(
        pa.array(words)
    )
    assert counts.tolist() == [
        len(tokens) * (tokens != ["[UNK]"]) for tokens in expected
    ]


def test_count_tokens_covers_full_text_of_every_row(spark, tmp_path):
    vocab_text = "ba ko Ri bako x xx one ##ba ##ko ##kobamu ##mu ##zé ##x ##xxx"
    (tmp_path / "vocab.txt").write_text(vocab_text.replace(" ", "\n"), encoding="utf-8")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    rows = edge_case_rows(0)
    result = count_tokens(
        documents(spark, rows).selectExpr("*", "'x' n_tokens"), vocabulary
    )
    result = result.collect()
    assert len(result) == len(rows)
    for row in result:
        counts = [
            greedy_token_count(word.decode(), vocabulary)
            for word in (row.text or "").encode().split()
        ]
        expected = len(counts), sum(counts) + counts.count(0), counts.count(0), "a.b"
        assert (row.n_words, row.n_tokens, row.n_unknown, row["a.b"]) == expected
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
