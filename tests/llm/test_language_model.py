import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cogledger.llm.language_model import ModelOptions, fit_and_score, load_model, score
from cogledger.llm.ngram_trie import (
    ABSENT_CODE,
    LOG_STEP,
    TrigramTrie,
    mapped_trie,
    quantise,
)
from tests.llm.support import edge_case_rows, documents, lower_words, random_words
from tests.support import tuples

END = ""
OPTIONS = ModelOptions(
    bigram_prior=30, trigram_prior=4, shard_tokens=5000, block_bytes=9000
)


def reference_scores(training_rows, rows):
    """Score rows with a dictionary-based reference model that quantises like the trie."""
    counts = Counter()
    for _, text in training_rows:
        tokens = [END, *lower_words(text), END]
        counts.update(
            [
                *tokens[1:],
                *zip(tokens, tokens[1:]),
                *zip(tokens, tokens[1:], tokens[2:]),
            ]
        )
    total = sum(count + 1 for key, count in counts.items() if isinstance(key, str)) + 1

    def quantise_prob(prob):
        return prob and 10 ** (round(math.log10(prob) / LOG_STEP) * LOG_STEP)

    def ngram_prob(*ngram):
        *_, prev_word, word = ngram
        prior = OPTIONS.bigram_prior
        bigram_count = counts[prev_word, word]
        bigram_prob = (bigram_count + prior * (counts[word] + 1) / total) / (
            counts[prev_word] + prior
        )
        bigram_prob = quantise_prob(bigram_prob) if bigram_count else bigram_prob
        if len(ngram) == 2:
            return bigram_prob
        denominator = counts[ngram[:2]] + OPTIONS.trigram_prior
        backoff_weight = quantise_prob(OPTIONS.trigram_prior / denominator)
        return min(
            1, quantise_prob(counts[ngram] / denominator) + backoff_weight * bigram_prob
        )

    for doc_id, text in rows:
        tokens = [END, *lower_words(text), END]
        ngrams = (tokens[max(i - 2, 0) : i + 1] for i in range(1, len(tokens)))
        unigram_log_prob = sum(
            math.log10((counts[token] + 1) / total) for token in tokens[1:]
        )
        n_known = sum(counts[token] > 0 for token in tokens[1:])
        yield doc_id, len(tokens) - 1, n_known, unigram_log_prob, sum(
            math.log10(ngram_prob(*g)) for g in ngrams
        )


def assert_scores(scored_df, training_rows, rows):
    def sort_results(results):
        return sorted(map(tuple, results), key=lambda row: repr(row[:3]))

    expected = sort_results(reference_scores(training_rows, rows))
    assert sort_results(scored_df.collect()) == [pytest.approx(row) for row in expected]


def test_mapped_trie_finds_exactly_the_stored_ngrams(tmp_path):
    rng = np.random.default_rng(0)
    queries = rng.zipf(1.4, (4000, 3)) % 100_000
    trigrams = np.unique(queries[:2000], axis=0)
    bigrams = np.unique(trigrams[:, :2], axis=0)
    values = [rng.random(len(nodes)) for nodes in (bigrams, bigrams, trigrams)]
    TrigramTrie.encode(list(trigrams.T), values).save((tmp_path / "trie").as_uri())
    codes = [
        dict(zip(map(tuple, n), quantise(v)))
        for n, v in zip((bigrams, bigrams, trigrams), values)
    ]
    expected = [
        [
            codes[0].get(ngram[:2], ABSENT_CODE),
            codes[1].get(ngram[:2], 0),
            codes[2].get(ngram, ABSENT_CODE),
        ]
        for ngram in map(tuple, queries)
    ]
    with mapped_trie((tmp_path / "trie").as_uri()) as trie:
        assert trie.look_up(*queries.T).tolist() == expected


def test_scores_match_reference_model_with_skewed_context(spark, tmp_path):
    rows = [
        (doc_id, " ".join(random_words(doc_id % 60, doc_id % 150)))
        for doc_id in range(300)
    ]
    rows += [
        (400 + i, " ".join(f"So it {word}" for word in random_words(150, -i)))
        for i in range(30)
    ]
    rows += edge_case_rows(1000)
    training_rows = [row for row in rows if row[0] is not None and row[0] % 4]
    model_dir = str(tmp_path / "a model")
    model, scored_df = fit_and_score(
        documents(spark, rows), F.col("doc_id") % 4 != 0, OPTIONS, model_dir
    )
    assert model.layout.shards > 5 and model.layout.spreads.max() > 1
    assert_scores(scored_df, training_rows, rows)

    new_rows = [(1, "so it goes with unseen words"), (2, rows[310][1]), (3, None)]
    assert_scores(score(model, documents(spark, new_rows)), training_rows, new_rows)
    assert_scores(
        score(load_model(spark, model_dir), documents(spark, new_rows)),
        training_rows,
        new_rows,
    )


def test_loading_incomplete_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_empty_training_set(spark, rows):
    _, scored_df = fit_and_score(documents(spark, rows), F.lit(False))
    assert tuples(scored_df) == [(1, 3, 0, 0.0, 0.0)] * len(rows)
