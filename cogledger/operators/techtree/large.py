"""The graph algorithms of ``small``, implemented as iterative joins for trees of any size.

Each iteration is checkpointed, which truncates lineage and limits recomputation after executor
loss to one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogledger.operators.research import RESEARCH
from cogledger.operators.sizing import (
    checkpoint_with_size,
    checkpoint_rows,
    salted_join,
)

_PATH_KEY = [*RESEARCH, "prerequisite"]
_MAX_UNION_BRANCHES = 8


class _UnionAccumulator:
    """Accumulate rows across iterations, checkpointing when the union has too many branches."""

    def __init__(self, rows: DataFrame):
        self.rows, self._branches = rows, 1

    def add(self, new_rows: DataFrame) -> None:
        self.rows, self._branches = self.rows.unionByName(new_rows), self._branches + 1
        if self._branches > _MAX_UNION_BRANCHES:
            self.rows, self._branches = checkpoint_rows(self.rows.hint("rebalance")), 1


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by repeatedly extending the frontier of longest known paths.

    A small frontier is extended by every known path (path doubling), so long chains need few
    iterations. A large frontier is cheaper to extend by single edges.
    """
    direct_paths = frontier = checkpoint_with_size(edges.withColumn("hops", F.lit(1)))
    known_paths = _UnionAccumulator(direct_paths.rows)
    max_hops = 1
    while frontier.count:
        use_doubling = frontier.count <= direct_paths.count
        extensions = (
            known_paths.rows if use_doubling else direct_paths.rows
        ).withColumnRenamed("hops", "further")
        new_paths = checkpoint_rows(
            _extend_paths(frontier.rows, extensions)
            .groupBy(*_PATH_KEY)
            .agg(F.min(F.col("hops") + F.col("further")).alias("hops"))
            .join(known_paths.rows.hint("merge"), _PATH_KEY, "left_anti")
        )
        known_paths.add(new_paths)
        max_hops += max_hops if use_doubling else 1
        frontier = checkpoint_with_size(new_paths.filter(F.col("hops") == max_hops))
    return known_paths.rows


def detours(edges: DataFrame) -> DataFrame:
    """Find redundant edges by breadth-first search from each research, tracking each path's first edge.

    A direct prerequisite has a detour if it is also reachable via a different first edge. The two
    earliest first edges to reach a node are enough to detect this, so later ones are pruned.
    """
    edges = edges.filter(F.col("research") != F.col("prerequisite"))
    branching_nodes = edges.groupBy(*RESEARCH).count().filter("count > 1")
    first_edges = edges.join(branching_nodes, list(RESEARCH), "left_semi")
    frontier = checkpoint_with_size(
        first_edges.withColumns({"via": F.col("prerequisite"), "hops": F.lit(1)})
    )
    known_paths = _UnionAccumulator(frontier.rows)
    arrival_window = Window.partitionBy(*_PATH_KEY).orderBy("hops", "via")
    for hops in count(2):
        if not frontier.count:
            break
        extended_paths = _extend_paths(frontier.rows, edges).filter(
            F.col("research") != F.col("prerequisite")
        )
        frontier = checkpoint_with_size(
            known_paths.rows.unionByName(extended_paths.withColumn("hops", F.lit(hops)))
            .groupBy(*_PATH_KEY, "via")
            .agg(F.min("hops").alias("hops"))
            .withColumn("arrival", F.row_number().over(arrival_window))
            .filter((F.col("arrival") <= 2) & (F.col("hops") == hops))
            .drop("arrival")
        )
        known_paths.add(frontier.rows)
    indirect_paths = known_paths.rows.filter("via != prerequisite").join(
        edges, _PATH_KEY, "left_semi"
    )
    return indirect_paths.select(*_PATH_KEY, F.col("hops").alias("detour_hops"))


def tiers(edges: DataFrame) -> DataFrame:
    """Assign topological tiers by repeatedly removing edges whose prerequisite has no pending edges."""
    tier_zero_defaults = edges.select(
        "game_name", "prerequisite", F.lit(None), F.lit(0)
    )
    pending_edges = edges
    resolved_edges = _UnionAccumulator(tier_zero_defaults.toDF(*_PATH_KEY, "tier"))
    for tier in count(1):
        pending_nodes = pending_edges.select(
            "game_name", F.col("research").alias("prerequisite")
        ).distinct()
        pending_nodes = pending_nodes.withColumn("waits", F.lit(True))
        join_keys = ["game_name", "prerequisite"]
        flagged_edges = checkpoint_rows(
            salted_join(
                pending_edges, pending_nodes, join_keys, "left", spread_by=["research"]
            )
        )
        ready_edges = flagged_edges.filter(F.isnull("waits")).select(
            *_PATH_KEY, F.lit(tier).alias("tier")
        )
        if ready_edges.isEmpty():
            break
        resolved_edges.add(ready_edges)
        pending_edges = flagged_edges.filter("waits").select(*_PATH_KEY)

    blocked_edges = pending_edges.select(
        *_PATH_KEY, F.lit(None).cast("int").alias("tier")
    )
    deepest = F.min(F.struct((-F.col("tier")).alias("depth"), "tier", "prerequisite"))
    is_blocked = F.bool_or(F.isnull("tier"))
    return (
        blocked_edges.unionByName(resolved_edges.rows)
        .groupBy(*RESEARCH)
        .agg(is_blocked.alias("blocked"), F.when(~is_blocked, deepest).alias("deepest"))
        .select(
            *RESEARCH,
            "blocked",
            "deepest.tier",
            F.col("deepest.prerequisite").alias("deepest_prerequisite"),
        )
    )


def cycles(edges: DataFrame) -> DataFrame:
    """Find cyclic strongly connected components by forward and backward min-label propagation.

    A research whose two labels are equal belongs to that label's component. Edges between nodes with
    different labels cannot be on a cycle and are dropped. The rest are relabelled until none remain.
    """
    pending_edges = checkpoint_with_size(edges)
    member_dfs = []
    while not member_dfs or pending_edges.count:
        labels = _find_min_reachable(pending_edges.rows).hint("merge")
        same_label_edges = checkpoint_rows(
            pending_edges.rows.join(labels, list(RESEARCH)).join(
                labels.withColumnRenamed("research", "prerequisite"),
                ["game_name", "prerequisite", "needed", "needing"],
            )
        )
        in_component = F.col("needed") == F.col("needing")
        member_dfs.append(
            same_label_edges.filter(in_component).select(
                *RESEARCH, F.col("needed").alias("cycle_id")
            )
        )
        pending_edges = checkpoint_with_size(
            same_label_edges.filter(~in_component).select(*_PATH_KEY)
        )
    members = reduce(DataFrame.union, member_dfs).distinct()
    cycle_sizes = members.groupBy("game_name", "cycle_id").agg(
        F.count("*").alias("cycle_size")
    )
    return members.join(cycle_sizes, ["game_name", "cycle_id"])


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join each path to every extension that starts at its end node, salting high-degree nodes."""
    paths = paths.withColumnRenamed("prerequisite", "joint")
    extensions = extensions.withColumnRenamed("research", "joint")
    return salted_join(
        paths, extensions, ["game_name", "joint"], spread_by=["research"]
    ).drop("joint")


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """Return the minimum name each research reaches forward (``needed``) and backward (``needing``), itself included."""
    node_key = ["game_name", "forward", "research"]
    forward_edges = edges.select("game_name", F.lit(True), "research", "prerequisite")
    backward_edges = edges.select("game_name", F.lit(False), "prerequisite", "research")
    all_edges = forward_edges.union(backward_edges).toDF(*node_key, "reached")
    endpoints = all_edges.select(
        "game_name", "forward", F.explode(F.array("research", "reached"))
    )
    labels = checkpoint_rows(
        endpoints.toDF(*node_key).distinct().withColumn("label", F.col("research"))
    )
    while True:
        # A label is itself a reachable node, so following labels too (pointer jumping) shortcuts long paths.
        links = all_edges.union(labels)
        target_labels = labels.withColumnRenamed("research", "reached")
        join_keys = [*node_key[:2], "reached"]
        candidate_labels = salted_join(
            links, target_labels, join_keys, spread_by=["research"]
        ).select(*node_key, "label")
        updated_labels = checkpoint_rows(
            labels.withColumn("before", F.col("label"))
            .unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy(*node_key)
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        )
        labels = updated_labels.drop("before")
        if updated_labels.filter(F.col("label") != F.col("before")).isEmpty():
            return labels.groupBy(*RESEARCH).agg(
                F.min(F.when(F.col("forward"), F.col("label"))).alias("needed"),
                F.min(F.when(~F.col("forward"), F.col("label"))).alias("needing"),
            )
