"""Batch processing of load requests.

A request is ``(request_id, date, game_name, log_path, tech_path)``. Its date is used as the import
date, and its paths refer to files in the landing zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.loading.imports import count_load_outcomes
from cogledger.model import IMPORT_KEY
from cogledger.operators.parsing import parse_imports
from cogledger.operators.sizing import lookup, checkpoint_with_size, checkpoint_rows
from cogledger.sources.fact_store import FactStore
from cogledger.sources.scratch import ScratchTable
from cogledger.sources.text import LandingZone
from cogledger.sources.uploads import line_count

_FILE_TYPES = ("log", "tech")


def validate_requests(
    requests: DataFrame, files: DataFrame, detail: str = "file"
) -> DataFrame:
    """Add a ``status`` column to each request: ``ok``, or the first validation failure.

    ``files`` must have a ``path`` column and a non-null column named by ``detail``. The latter is
    joined in for both of the request's files as ``log_<detail>`` and ``tech_<detail>``.
    """
    available_files = checkpoint_with_size(files.select("path", detail))
    for file_type in _FILE_TYPES:
        prefixed_files = available_files._replace(
            rows=available_files.rows.toDF(f"{file_type}_path", f"{file_type}_{detail}")
        )
        requests = lookup(
            requests,
            prefixed_files,
            [f"{file_type}_path"],
            "left",
            spread_by=["request_id"],
        )
    has_missing_argument = (
        F.isnull("game_name") | F.isnull("log_path") | F.isnull("tech_path")
    )
    status = (
        F.when(has_missing_argument, "missing_argument")
        .when(F.isnull(f"log_{detail}"), "missing_log")
        .when(F.isnull(f"tech_{detail}"), "missing_tech")
        .otherwise("ok")
    )
    return requests.withColumn("status", status)


def dry_run(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Report each request's validation status and file line counts without loading anything.

    ``merges`` flags valid requests that share an import key (same game, same second) and would
    therefore be merged into one import.
    """
    line_counts = uploads.select(
        "path", line_count(F.col("content")).alias("line_count")
    )
    validated = validate_requests(requests, line_counts, detail="line_count")
    valid_counts = (
        validated.filter(F.col("status") == "ok").groupBy(*IMPORT_KEY, "status").count()
    )
    duplicate_keys = valid_counts.filter(F.col("count") > 1)
    return lookup(
        validated,
        duplicate_keys,
        [*IMPORT_KEY, "status"],
        "left",
        spread_by=["request_id"],
    ).select(
        "request_id",
        "status",
        "log_line_count",
        "tech_line_count",
        F.isnotnull("count").alias("merges"),
    )


def validate_against_inbox(requests: DataFrame, landing_zone: LandingZone) -> DataFrame:
    """Validate requests against the landing zone, looking up only the files they reference."""
    requested_paths = requests.select(
        F.explode(F.array("log_path", "tech_path")).alias("path")
    )
    files = landing_zone.files(requested_paths).select(
        "path", F.struct("file", "size").alias("file")
    )
    return validate_requests(requests, files)


def read_request_lines(validated: DataFrame, landing_zone: LandingZone) -> DataFrame:
    """Read the numbered log and tech lines of each request that passed ``validate_against_inbox``."""
    files = F.explode(
        F.create_map(F.lit("log"), "log_file", F.lit("tech"), "tech_file")
    )
    files_to_read = validated.filter(F.col("status") == "ok").select(
        "*", files.alias("source", "found")
    )
    lines = landing_zone.lines(
        files_to_read.select("request_id", "source", *IMPORT_KEY, "found.*")
    )
    return lines.select("request_id", "source", "line_no", *IMPORT_KEY, "line")


def load_requests(
    store: FactStore, requests: DataFrame, landing_zone: LandingZone, label: str = ""
) -> None:
    """Load all valid requests and record every request's outcome in the ``requests`` table.

    Requests are not deduplicated: two that reference the same files load the data twice.
    """
    validated = checkpoint_rows(validate_against_inbox(requests, landing_zone))
    lines = read_request_lines(validated, landing_zone).withColumnRenamed(
        "line_no", "line_pos"
    )
    imports = validated.filter(F.col("status") == "ok").select(*IMPORT_KEY).distinct()
    with ScratchTable(lines, "lines") as lines, store.transaction(label) as txn:
        log_lines, tech_lines = (
            lines.filter(F.col("source") == file_type).drop("source")
            for file_type in _FILE_TYPES
        )
        parsed = parse_imports(log_lines, tech_lines, key=["request_id"])
        txn.write(outcomes=parsed.outcomes, imports=imports)
        counts = count_load_outcomes(
            validated, txn.table("facts"), txn.table("rejections"), ("request_id",)
        )
        outcomes = validated.replace("ok", "loaded", "status").join(
            counts, "request_id"
        )
        rejection_count = F.col("rejected_lines") + F.col("rejected_tokens")
        txn.write(requests=outcomes.withColumn("rejections", rejection_count))
