"""Schemas and reader for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.model import FACT_SCHEMA
from cogledger.sources.filesystem import literal

_LINES_SCHEMA = "game_name string, date timestamp_ntz, line_pos bigint, line string"

SCHEMAS = {
    "raw_data": FACT_SCHEMA,
    "log_lines": _LINES_SCHEMA,
    "tech_lines": _LINES_SCHEMA,
    "live_lines": (
        "message_id bigint, game_name string, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "line string"
    ),
    "import_requests": (
        "request_id bigint, date timestamp_ntz, game_name string, log_path string, tech_path string"
    ),
    "upload_files": "path string, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal(f"{data_dir}/{name}.parquet")
    )
