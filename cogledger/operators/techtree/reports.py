"""Reports on tech tree structure. ``edges`` is the prerequisite edge list from the ``research`` module."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger import settings
from cogledger.model import FORCE_KEY
from cogledger.operators.research import COMPLETION_KEY, RESEARCH, list_tree_researches
from cogledger.operators.sizing import (
    lookup,
    checkpoint_with_size,
    checkpoint_rows,
    split_by_size,
    repartition_fixed,
)
from cogledger.operators.techtree import large, small


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all transitive prerequisites with minimum ``hops``. A research on a cycle requires itself."""
    schema_ddl = "research string, prerequisite string, hops int"
    return _traverse_trees(
        edges,
        small.each_research,
        small.shortest_paths,
        large.shortest_paths,
        schema_ddl,
    )


def find_redundant_edges(edges: DataFrame) -> DataFrame:
    """Return each edge that is individually implied by the others, with its shortest detour length."""
    schema_ddl = "research string, prerequisite string, detour_hops int"
    return _traverse_trees(
        edges, small.each_research, small.detours, large.detours, schema_ddl
    )


def assign_tiers(edges: DataFrame) -> DataFrame:
    """Assign each research the tier above its deepest prerequisite, unless a cycle blocks it."""
    schema_ddl = (
        "research string, blocked boolean, tier int, deepest_prerequisite string"
    )
    return _traverse_trees(edges, small.each_tree, small.tiers, large.tiers, schema_ddl)


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return the cyclic strongly connected components, each identified by its minimum research name."""
    schema_ddl = "research string, cycle_id string, cycle_size bigint"
    return _traverse_trees(
        edges, small.each_tree, small.cycles, large.cycles, schema_ddl
    )


def remaining_research(completions: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the total and remaining requirements of each research that a force has not completed."""
    closure = checkpoint_with_size(_reflexive_closure(edges))
    completions = repartition_fixed(completions, *FORCE_KEY)
    required_counts = closure.rows.groupBy(*RESEARCH).agg(
        F.count("*").alias("required")
    )
    targets = lookup(
        completions.select(*FORCE_KEY).distinct(),
        required_counts,
        ["game_name"],
        spread_by=["force"],
    )
    completed_prerequisites = completions.select(
        *FORCE_KEY, F.col("research").alias("prerequisite")
    )
    progress = lookup(
        completed_prerequisites,
        closure,
        ["game_name", "prerequisite"],
        spread_by=["force"],
    )
    # Target rows carry the required count; each completed requirement adds one row with a prerequisite.
    return (
        _union_all(targets, progress)
        .groupBy(*COMPLETION_KEY)
        .agg(
            F.max("required").alias("required"),
            (F.max("required") - F.count("prerequisite")).alias("remaining"),
            F.count_if(F.col("prerequisite") == F.col("research")).alias("finished"),
        )
        .filter(F.col("finished") == 0)
        .drop("finished")
    )


def count_downstream_unlocks(edges: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Count the other researches, items and fluids that transitively depend on each research."""
    closure = checkpoint_rows(_reflexive_closure(edges))
    dependents = closure.filter(F.col("research") != F.col("prerequisite"))
    materials = (
        closure.join(unlocks.hint("merge"), list(RESEARCH)).drop("research").distinct()
    )
    all_researches = closure.filter(F.col("research") == F.col("prerequisite")).drop(
        "research"
    )
    # Only dependent rows have a research and only material rows have a kind; the rest supply zero counts.
    return (
        _union_all(dependents, materials, all_researches)
        .groupBy("game_name", "prerequisite")
        .agg(
            F.count("research").alias("dependents"),
            F.count_if(F.col("kind") == "SOLID").alias("gated_items"),
            F.count_if(F.col("kind") == "FLUID").alias("gated_fluids"),
        )
        .withColumnRenamed("prerequisite", "research")
    )


def _reflexive_closure(edges: DataFrame) -> DataFrame:
    """Return distinct pairs of each research with itself and with its transitive prerequisites."""
    non_self_pairs = (
        compute_transitive_closure(edges)
        .filter(F.col("research") != F.col("prerequisite"))
        .drop("hops")
    )
    return non_self_pairs.union(
        list_tree_researches(edges).select(*RESEARCH, "research")
    )


def _traverse_trees(
    edges: DataFrame,
    apply_fn: Callable,
    local_fn: Callable,
    distributed_fn: Callable,
    schema_ddl: str,
) -> DataFrame:
    """Run ``local_fn`` via ``apply_fn`` on trees within the size limit, and ``distributed_fn`` on the rest."""
    small_trees, large_trees = split_by_size(edges, ["game_name"], settings.GROUP_ROWS)
    local_result = apply_fn(small_trees, local_fn, schema_ddl)
    return (
        local_result
        if large_trees is None
        else local_result.unionByName(distributed_fn(checkpoint_rows(large_trees)))
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
