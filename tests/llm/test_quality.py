"""Tests for the quality model, using synthetic clean and corrupted text."""

import numpy as np
import pyarrow as pa
import pytest

from cogledger.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic_curve
from cogledger.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm.support import (
    edge_case_rows,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, tuples


def example(doc_id):
    words = random_words(30 + doc_id % 90, doc_id)
    corrupted = ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 40)]
    return (corrupted[doc_id % 3], 0) if doc_id % 4 == 0 else (" ".join(words) + ".", 1)


def labels(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, quality bigint")
    )


def compute_statistics(texts):
    return compute_text_statistics(pa.array(map(str.encode, texts), pa.binary()))


def test_statistics_match_hand_computed_values():
    empty_stats, text_stats = compute_statistics(["", "Go go!\nGo go!\ngo go 1234"])
    ratios = dict(zip(STATISTIC_NAMES, text_stats**2))
    assert not empty_stats.any()
    assert (ratios["upper_case"], ratios["digits"]) == pytest.approx((2 / 24, 4 / 24))
    assert (ratios["repeated_words"], ratios["commonest_word"]) == pytest.approx(
        (4 / 7, 3 / 7)
    )
    assert (ratios["doubled_words"], ratios["repeated_lines"]) == pytest.approx(
        (1 / 7, 1 / 3)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1, 2, 0.5])
    features = FourierFeatures.draw(scales, 20_000, seed=1).of(points)
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.04
    )


def test_isotonic_fit_pools_adjacent_violators():
    points = np.array([[1, 1, 0], [1, 2, 1], [3, 9, 0], [1, 5, 1]], float)
    assert [part.tolist() for part in fit_isotonic_curve(points)] == [
        [1, 2.75, 5],
        [0, 0.25, 1],
    ]


def test_fit_matches_ridge_solution_and_generalises_to_unseen_texts(spark):
    texts, true_labels = zip(*map(example, range(600)))
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows(1000)])
    label_rows = [
        *enumerate(true_labels[:400]),
        (0, true_labels[0]),
        (500, None),
        (501, 7),
        (None, 1),
        (9999, 0),
    ]
    model = fit_quality_model(docs_df, labels(spark, label_rows), n_features=128)

    features = model.features.of(compute_statistics(texts[:400]))
    centred_labels = np.array(true_labels[:400]) - 0.75
    gradient = (
        features.T @ (features @ model.weights - centred_labels) + 0.1 * model.weights
    )
    assert gradient == pytest.approx(0, abs=1e-8)

    scored_rows = tuples(docs_df.select("doc_id", model.score("text")))
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1000] == pytest.approx(scores[1001])
    assert (
        np.mean([(scores[i] >= 0.5) == true_labels[i] for i in range(400, 600)]) >= 0.98
    )


@pytest.mark.parametrize("given, expected", [([], 0.5), ([(1, 0), (2, 0)], 0.0)])
def test_scores_equal_prior_with_empty_or_single_class_labels(spark, given, expected):
    docs_df = documents(spark, [(1, "one"), (2, None), (3, "three")])
    score_col = fit_quality_model(docs_df, labels(spark, given), n_features=16).score(
        "text"
    )
    assert tuples(docs_df.select(score_col)) == [(expected,)] * 3
    assert documents(spark, []).select(score_col).collect() == []
