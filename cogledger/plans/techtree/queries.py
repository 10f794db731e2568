"""Jobs that analyze the tech tree in each game's latest import."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.operators import history, research
from cogledger.operators.techtree import reports
from cogledger.plans.inputs import read_latest_facts


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each research's direct and transitive prerequisites, with the minimum hop count."""
    return reports.compute_transitive_closure(
        research.prerequisites(read_latest_facts(spark, data_dir))
    )


def research_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topological tiers, placing each research above all of its prerequisites."""
    return reports.assign_tiers(
        research.prerequisites(read_latest_facts(spark, data_dir))
    )


def prerequisite_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of researches that can never start because of a dependency cycle."""
    return reports.find_cycles(
        research.prerequisites(read_latest_facts(spark, data_dir))
    )


def redundant_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the prerequisite edges that other edges already imply."""
    return reports.find_redundant_edges(
        research.prerequisites(read_latest_facts(spark, data_dir))
    )


def remaining_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the researches a force still needs in order to reach each uncompleted research."""
    latest_facts = read_latest_facts(spark, data_dir)
    return reports.remaining_research(
        research.get_first_completions(latest_facts),
        research.prerequisites(latest_facts),
    )


def gateway_researches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the researches, items and fluids downstream of each research."""
    latest_facts = read_latest_facts(spark, data_dir)
    return reports.count_downstream_unlocks(
        research.prerequisites(latest_facts), research.unlocks(latest_facts)
    )


def tech_tree_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games with identical tech trees."""
    return history.group_tree_variants(read_latest_facts(spark, data_dir))
