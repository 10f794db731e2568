"""Jobs that parse history log and tech file lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.functions.kinds import is_fact_type
from cogledger.loading.requests import validate_against_inbox, read_request_lines
from cogledger.model import COUNTER_TYPES, FACT_COLUMNS, IMPORT_KEY, SIDES
from cogledger.operators import log_series, parsing
from cogledger.operators.balances import balances
from cogledger.operators.sizing import checkpoint_rows
from cogledger.plans.inputs import (
    read_lines_for_parsing,
    stage_uploaded_files,
    read_pending_lines,
)
from cogledger.session import new_scratch_path
from cogledger.sources.store import save
from cogledger.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and tech files of every valid import request as numbered lines."""
    inbox = stage_uploaded_files(spark, data_dir)
    validated_requests = validate_against_inbox(
        read_table(spark, data_dir, "import_requests"), inbox
    )
    return read_request_lines(validated_requests, inbox)


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game time, force and tokens of every valid log line."""
    records = parsing.parse_log_records(read_table(spark, data_dir, "log_lines"))
    token_count = F.zeroifnull(F.array_size(F.split("tokens", ";"))).alias(
        "token_count"
    )
    return records.select(
        *IMPORT_KEY, "line_pos", "ig_date", "ig_tick", "force", token_count, "tokens"
    )


def classify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each log and tech data token with the type and subtype in effect at its position."""
    log_lines, tech_lines = read_pending_lines(spark, data_dir)
    columns = [
        "source",
        *IMPORT_KEY,
        "line_pos",
        "field_no",
        "token",
        "data_type",
        "data_subtype",
    ]
    log_tokens = parsing.explode_data_tokens(
        parsing.parse_log_records(log_lines), "log"
    )
    tech_tokens = parsing.explode_data_tokens(
        parsing.parse_tech_records(tech_lines), "tech"
    )
    return log_tokens.select(columns).union(tech_tokens.select(columns))


def log_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the history logs into facts."""
    log_lines = read_lines_for_parsing(spark, data_dir, "log_lines")
    return parsing.parse_logs(log_lines).facts.select(*FACT_COLUMNS)


def tech_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the tech files into edges from each research to its unlocks and prerequisites."""
    edges = parsing.parse_tech_edges(
        read_lines_for_parsing(spark, data_dir, "tech_lines")
    )
    return edges.select(*IMPORT_KEY, "data_type", "data_subtype", "research", "target")


def tech_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the tech files into facts, using the force and game time of the last log line."""
    parsed_logs = parsing.parse_log_records(read_table(spark, data_dir, "log_lines"))
    tech_lines = read_lines_for_parsing(spark, data_dir, "tech_lines")
    return parsing.parse_tech(tech_lines, parsed_logs).facts.select(*FACT_COLUMNS)


def waiting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log and tech files of all pending imports into facts, without persisting them."""
    return parsing.parse_imports(*read_pending_lines(spark, data_dir)).facts.select(
        *FACT_COLUMNS
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines and tokens to a quarantine table, with the rejection reason."""
    rejected = parsing.parse_imports(*read_pending_lines(spark, data_dir)).quarantine
    quarantine = rejected.select(
        *IMPORT_KEY, "source", "line_pos", "line", "token", "reason"
    )
    return save(quarantine, new_scratch_path(spark, "quarantine"))


def logs_to_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net balances per force, name and logged game time from the raw logs."""
    return balances(
        checkpoint_rows(
            log_facts(spark, data_dir).filter(is_fact_type(COUNTER_TYPES, SIDES))
        )
    )


def scalar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rocket, launch and evolution time series, including values dropped on load."""
    return log_series.scalar_series(read_table(spark, data_dir, "log_lines"))


def first_rocket_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forces across all games by the time of their first logged rocket."""
    return log_series.first_rocket_ranking(read_table(spark, data_dir, "log_lines"))


def surviving_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect game reloads in each log and flag the gameplay they rolled back."""
    return log_series.surviving_timeline(read_table(spark, data_dir, "log_lines"))


def surviving_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the history logs into facts, excluding lines rolled back by a game reload."""
    log_lines = log_series.drop_rolled_back_lines(
        read_lines_for_parsing(spark, data_dir, "log_lines")
    )
    return parsing.parse_logs(log_lines).facts.select(*FACT_COLUMNS)
