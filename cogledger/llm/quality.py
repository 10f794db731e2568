"""A quality classifier: kernel ridge regression over text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel. Training reads
every labelled document, but only fixed-size aggregates leave the executors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.llm import arrays, corpus
from cogledger.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from cogledger.operators.sizing import lookup
from cogledger.sources.scratch import ScratchTable

_CALIBRATION_BINS = 1000

# Keeps standardisation from amplifying statistics that are nearly constant in the training data.
_MIN_STDDEV = 0.05


class FourierFeatures(NamedTuple):
    """A random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


class QualityModel(NamedTuple):
    """Ridge ``weights`` with ``prior`` as the intercept, plus a monotonic calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 using only the full text. Null is scored as empty."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.prior
                + self.features.of(compute_text_statistics(texts)) @ self.weights
            )
            return pa.array(np.interp(raw_scores, self.knots, self.probabilities))

        return probability(corpus.encode_utf8(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 512,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model of the 0/1 column ``label_col`` of ``labels``, joined to texts on ``doc_id``.

    The kernel's length scale is ``bandwidth`` times the typical norm of the standardised
    statistics. Calibration uses each document's leave-one-out score, so it needs no holdout set.

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for a document are
    averaged, each duplicate document counts as an example, and null text is treated as empty.
    Other columns are ignored. If there is only one class, every score equals that label; if there
    are no labels, every score is 0.5.
    """
    targets = labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
    targets = targets.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    targets = targets.agg(F.avg("label").alias("label"))
    labelled = lookup(
        documents.select("doc_id", "text"), targets, ["doc_id"], spread_by=["text"]
    )

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return _matrix_to_lists(compute_text_statistics(texts))

    training_df = labelled.select(
        "label", statistics_udf(corpus.encode_utf8("text")).alias("statistics")
    )
    with ScratchTable(training_df, "quality-examples") as examples:
        stddev_exprs = (
            F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES))
        )
        ((prior, *stddevs),) = examples.select(F.avg("label"), *stddev_exprs).collect()
        prior = 0.5 if prior is None else prior
        stddevs = np.fmax(np.array(stddevs, float), _MIN_STDDEV)
        length_scales = stddevs * bandwidth * np.sqrt(len(STATISTIC_NAMES))
        features = FourierFeatures.draw(length_scales, n_features, seed)

        gram, moments = _compute_normal_equations(examples, features, prior)
        # Avoid ``inv``: it can deadlock in OpenBLAS after the process forks, e.g. to start Spark.
        inverse = np.linalg.pinv(gram + penalty * np.eye(n_features), hermitian=True)
        model = QualityModel(
            features, prior, inverse @ moments, np.zeros(1), np.full(1, prior)
        )
        return _calibrate(model, examples, inverse)


def fit_isotonic_curve(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on rows of (weight, sum of x, sum of y) sorted by x."""
    pools = []
    for pool in points:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weights, x_sums, y_sums = np.transpose(pools)
    return x_sums / weights, y_sums / weights


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y per partition, then merge the partial sums by matrix row."""
    n_features = len(features.phases)
    schema = "row long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for feature_matrix, labels in _iter_feature_batches(batches, features):
            total[:, :-1] += feature_matrix.T @ feature_matrix
            total[:, -1] += feature_matrix.T @ (labels - prior)
        yield pa.record_batch(
            {"row": np.arange(n_features), "sums": _matrix_to_lists(total)}
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for batch in batches:
            np.add.at(total, batch["row"].to_numpy(), _lists_to_matrix(batch["sums"]))
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"row": rows, "sums": _matrix_to_lists(total[rows])})

    row_sums = (
        examples.mapInArrow(sum_partition, schema)
        .repartition("row")
        .mapInArrow(merge_sums, schema)
    )
    total = np.zeros((n_features, n_features + 1))
    for batch in filter(len, row_sums.toArrow().to_batches()):
        total[batch["row"].to_numpy()] = _lists_to_matrix(batch["sums"])
    return total[:, :-1], total[:, -1]


def _calibrate(
    model: QualityModel, examples: DataFrame, inverse: np.ndarray
) -> QualityModel:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in _iter_feature_batches(batches, model.features):
            leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
            scores = (
                model.prior + feature_matrix @ model.weights - leverage * labels
            ) / (1 - leverage)
            yield pa.record_batch({"ridge": scores.clip(-1, 2), "label": labels})

    bins = (
        examples.mapInArrow(score_leave_one_out, "ridge double, label double")
        .groupBy(F.floor(F.col("ridge") * _CALIBRATION_BINS))
        .agg(F.count("*"), F.sum("ridge"), F.sum("label"))
        .collect()
    )
    if not bins:
        return model
    knots, probabilities = fit_isotonic_curve(np.array(sorted(bins))[:, 1:])
    return model._replace(knots=knots, probabilities=probabilities)


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield features.of(_lists_to_matrix(batch["statistics"])), batch[
            "label"
        ].to_numpy()


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return arrays.to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _lists_to_matrix(column: pa.Array) -> np.ndarray:
    return arrays.from_lists(column)[0].reshape(len(column), -1)
