"""Jobs that train models on each game's latest import.

Jobs that evaluate a model append its metrics to the ``model-metrics`` table in the shared folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from cogledger.learning import (
    forecast,
    launches,
    neighbours,
    next_research,
    playstyles,
    recipes,
)
from cogledger.learning.evaluation import EvaluationResult, record_metrics
from cogledger.plans.inputs import read_latest_facts
from cogledger.session import ensure_shared_folder

_log = logging.getLogger(__name__)


def similar_forces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each force's five nearest neighbours in other games by production mix."""
    return neighbours.similar_forces(read_latest_facts(spark, data_dir))


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the forces of all games into eight play styles by production mix."""
    return playstyles.cluster_playstyles(read_latest_facts(spark, data_dir))


def launch_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each force's first hour whether it launches, using models trained on other games."""
    return _log_and_get_predictions(
        "launch prediction",
        launches.predict_launches(read_latest_facts(spark, data_dir)),
    )


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last reading of each item and fluid counter from its earlier readings."""
    return _log_and_get_predictions(
        "production forecast", forecast.backtest(read_latest_facts(spark, data_dir))
    )


def next_research_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three researches per force and backtest them against its actual next research."""
    return _log_and_get_predictions(
        "next research", next_research.backtest(read_latest_facts(spark, data_dir))
    )


def recipe_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the ingredients and their quantities for each item and fluid."""
    return recipes.infer_recipes(read_latest_facts(spark, data_dir))


def _log_and_get_predictions(model_name: str, result: EvaluationResult) -> DataFrame:
    metrics_path = (
        f"{ensure_shared_folder(result.predictions.sparkSession)}/model-metrics"
    )
    record_metrics(result, model_name, metrics_path)
    _log.info("%s: %s, recorded in %s", model_name, result.metrics, metrics_path)
    return result.predictions
