"""Jobs that replay a stored table as a stream into a new store, across several micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.plans.inputs import (
    read_latest_facts,
    read_stored_facts,
    stage_uploaded_files,
)
from cogledger.session import new_scratch_path
from cogledger.sources.tables import read_table
from cogledger.streaming import live
from cogledger.streaming.feeds import backfill
from cogledger.streaming.imports import LatestImports, LoaderService


def stream_import_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader service over all import requests and return its log of outcomes."""
    job = LoaderService(
        spark, new_scratch_path(spark, "facts"), stage_uploaded_files(spark, data_dir)
    )
    return backfill(job, read_table(spark, data_dir, "import_requests"))


def stream_last_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each game's latest import as facts from all imports arrive in any order."""
    job = LatestImports(spark, new_scratch_path(spark, "latest"))
    return backfill(job, read_stored_facts(spark, data_dir))


def stream_log_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts from each live message exactly once."""
    return backfill(
        live.LiveFacts(spark, new_scratch_path(spark, "facts")),
        _read_messages(spark, data_dir),
    )


def stream_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the input and output counters of running games into balances."""
    job = live.LiveBalances(spark, new_scratch_path(spark, "balances"))
    return backfill(job, _read_messages(spark, data_dir))


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track production of each item and fluid in running games, flagging those that have stalled."""
    job = live.StallAlerts(spark, new_scratch_path(spark, "stalls"))
    return backfill(job, _read_messages(spark, data_dir))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly message counts, invalid lines and delays for each game."""
    job = live.FeedHealth(spark, new_scratch_path(spark, "health"))
    return backfill(job, _read_messages(spark, data_dir))


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each game's messages and report the game time covered by each play session."""
    job = live.PlaySessions(spark, new_scratch_path(spark, "sessions"))
    return backfill(job, _read_messages(spark, data_dir))


def stream_research_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the items and fluids that forces unlock as they complete research."""
    job = live.ResearchUnlocks(
        spark, new_scratch_path(spark, "unlocks"), read_latest_facts(spark, data_dir)
    )
    return backfill(job, _read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_lines")
