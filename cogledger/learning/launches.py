"""Predict from a force's first game hour whether it will ever launch anything."""

import sys
from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.functions.kinds import is_fact_type
from cogledger.functions.numbers import number
from cogledger.learning.evaluation import EvaluationResult
from cogledger.model import COUNTER_TYPES, FORCE_KEY, SIDES, TICKS_PER_HOUR
from cogledger.operators.sizing import checkpoint_rows
from cogledger.session import run_concurrently


def predict_launches(latest: DataFrame, num_folds: int = 3) -> EvaluationResult:
    """Score every force that logged items in its first hour, and compute the ROC AUC.

    Uses cross-validation grouped by game: each fold is scored by a logistic regression trained on
    the other folds. This prevents label leakage between forces of the same game.
    """
    fold = F.pmod(F.xxhash64("game_name"), F.lit(num_folds))
    examples = checkpoint_rows(
        _build_training_examples(latest).withColumn("fold", fold)
    )
    label_counts = examples.groupBy("fold", "launched").count().collect()

    def score_fold(test_fold: int) -> DataFrame:
        test_df = examples.filter(F.col("fold") == test_fold)
        positives, negatives = (
            sum(
                n
                for fold, launched, n in label_counts
                if fold != test_fold and launched == label
            )
            for label in (True, False)
        )
        if not (positives and negatives):
            return test_df.withColumn(
                "probability", F.lit((positives + 1) / (positives + negatives + 2))
            )
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=0.02,
            maxIter=10,
            tol=1e-3,
            predictionCol="probability",
        )
        return regression.fit(examples.filter(F.col("fold") != test_fold)).transform(
            test_df
        )

    scores = checkpoint_rows(
        reduce(
            DataFrame.union,
            run_concurrently(latest.sparkSession, score_fold, range(num_folds)),
        )
    )
    has_both_classes = len({row.launched for row in label_counts}) == 2
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(scores) if has_both_classes else None
    return EvaluationResult(
        scores.select(*FORCE_KEY, "launched", "probability"), {"area_under_roc": auc}
    )


def _build_training_examples(latest: DataFrame) -> DataFrame:
    """Build one row per force, with first-hour features and a label for whether it ever launched."""
    is_research = is_fact_type("RESEARCH", "COMPLETED")
    is_early_activity = (F.col("ig_tick") <= TICKS_PER_HOUR) & (
        is_fact_type(COUNTER_TYPES) | is_research
    )
    name = (
        F.when(is_research, F.col("value")).otherwise(F.col("data_name")).alias("name")
    )
    max_amounts = (
        latest.filter(is_early_activity | is_fact_type("LAUNCHED"))
        .groupBy(*FORCE_KEY, "data_type", "data_subtype", name)
        .agg(F.max(number("value")).alias("amount"))
    )

    def log_scale(total: Column) -> Column:
        return F.log1p(
            F.least(F.greatest(total, F.lit(0.0)), F.lit(sys.float_info.max))
        )

    counter_filters = [
        is_fact_type(data_type, side) for data_type in COUNTER_TYPES for side in SIDES
    ]
    totals = [
        F.sum(F.when(condition, F.col("amount"))) for condition in counter_filters
    ]
    distinct_counts = [
        F.count(F.when(condition, F.col("amount")))
        for condition in (is_research, counter_filters[0])
    ]
    forces = max_amounts.groupBy(*FORCE_KEY).agg(
        F.bool_or(is_fact_type("SOLID")).alias("logged_items"),
        (F.count_if(is_fact_type("LAUNCHED") & (F.col("amount") > 0)) > 0).alias(
            "launched"
        ),
        F.array(*map(log_scale, totals + distinct_counts)).alias("features"),
    )
    return forces.filter("logged_items").select(
        *FORCE_KEY,
        "launched",
        F.col("launched").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
