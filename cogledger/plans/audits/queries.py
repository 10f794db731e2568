"""Jobs that audit stored imports and pending tech files."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.operators import history, quality
from cogledger.plans.inputs import read_lines_for_parsing, read_stored_facts


def import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all imports, flagging those that appear truncated or loaded twice."""
    return history.import_audit(read_stored_facts(spark, data_dir))


def import_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log facts added or removed between each game's previous and latest imports."""
    return history.import_diff(read_stored_facts(spark, data_dir))


def tech_tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each game's tech tree between consecutive imports."""
    return history.diff_tech_trees(read_stored_facts(spark, data_dir))


def balance_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the facts that the balance views drop or duplicate."""
    return quality.balance_key_audit(read_stored_facts(spark, data_dir))


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with unknown types or malformed numeric values per game."""
    return quality.profile_facts(read_stored_facts(spark, data_dir))


def dangling_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prerequisites that a pending tech file references but never defines."""
    return quality.dangling_prerequisites(
        read_lines_for_parsing(spark, data_dir, "tech_lines")
    )
