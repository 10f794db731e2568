"""Evaluate models on held-out data and record their metrics."""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.operators.sizing import checkpoint_rows
from cogledger.sources.filesystem import literal


class EvaluationResult(NamedTuple):
    """Predictions and their metrics. A metric is None if there was no data to compute it on."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def evaluate(predictions: DataFrame, **metrics: Column) -> EvaluationResult:
    """Checkpoint the predictions and compute the named aggregate metrics over them."""
    predictions = checkpoint_rows(predictions)
    metrics_df = predictions.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return EvaluationResult(predictions, metrics_df.first().asDict())


def record_metrics(result: EvaluationResult, model_name: str, path: str) -> None:
    """Append a run's metrics to the table at ``path``. Safe for concurrent writers."""
    map_args = [arg for pair in result.metrics.items() for arg in map(F.lit, pair)]
    metrics_df = result.predictions.sparkSession.range(1, numPartitions=1).select(
        F.lit(model_name).alias("model"),
        F.explode(F.create_map(*map_args).cast("map<string,double>")).alias(
            "metric", "value"
        ),
        F.current_timestamp().alias("measured_at"),
    )
    metrics_df.write.parquet(f"{path}/run={uuid.uuid4()}")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read ``model``, ``metric``, ``value``, ``measured_at`` and ``run`` for all recorded runs."""
    return spark.read.parquet(literal(path))
