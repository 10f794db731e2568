"""Input helpers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.functions.numbers import floor_div
from cogledger.model import IMPORT_KEY
from cogledger.operators.overview import last_data
from cogledger.session import new_scratch_path
from cogledger.sources.fact_store import FactStore
from cogledger.sources.tables import read_table
from cogledger.sources.text import LandingZone
from cogledger.sources.uploads import stage_uploads

_LINES_PER_BUCKET = 256


def read_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, including all imports."""
    return read_table(spark, data_dir, "raw_data")


def create_store_with_history(spark: SparkSession, data_dir: str) -> FactStore:
    """Create a store populated with the existing fact table."""
    store = FactStore(spark, new_scratch_path(spark, "facts"))
    store.commit(facts=read_stored_facts(spark, data_dir))
    return store


def read_latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts from each game's latest import."""
    return last_data(read_stored_facts(spark, data_dir))


def read_lines_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table of lines, repartitioning across all cores if it has too few file splits."""
    lines = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() > parallelism:
        return lines
    return lines.repartition(
        parallelism, *IMPORT_KEY, floor_div("line_pos", _LINES_PER_BUCKET)
    )


def read_pending_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the history log lines and tech file lines that have not been loaded yet."""
    log_lines, tech_lines = (
        read_lines_for_parsing(spark, data_dir, table_name)
        for table_name in ("log_lines", "tech_lines")
    )
    return log_lines, tech_lines


def stage_uploaded_files(spark: SparkSession, data_dir: str) -> LandingZone:
    """Stage the uploads as text files in a new landing zone."""
    return stage_uploads(
        read_table(spark, data_dir, "upload_files"), new_scratch_path(spark, "inbox")
    )
