"""In-memory graph algorithms for tech trees that are small enough to fit in a single task."""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cogledger import settings
from cogledger.operators.sizing import repartition_fixed
from cogledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Adjacency list that maps each research to its direct prerequisites.
Tree = dict[str, set[str]]
Rows = Iterator[tuple]

_ROWS_PER_BATCH = 50_000


def each_tree(
    edges: DataFrame, walk: Callable[[Tree], Rows], columns: str
) -> DataFrame:
    """Apply ``walk`` to each game's tree and return its rows with ``game_name`` prepended."""
    return _apply_per_tree(edges, ["game_name"], walk, columns)


def each_research(
    edges: DataFrame, search: Callable[[Tree, str], Rows], columns: str
) -> DataFrame:
    """Run ``search`` from every research, sharding the searches of larger trees across tasks."""
    edge_count = F.count("*").over(Window.partitionBy("game_name"))
    with_shard_count = edges.withColumn(
        "lots", F.ceil(edge_count / settings.SEARCH_EDGES.of(edges.sparkSession))
    )
    replicated_edges = with_shard_count.withColumn(
        "lot", F.expr("explode(sequence(0, lots - 1))")
    )

    def search_shard(tree: Tree, shard_index: int, num_shards: int) -> Rows:
        for research in sorted(tree)[shard_index::num_shards]:
            yield from search(tree, research)

    return _apply_per_tree(
        replicated_edges, ["game_name", "lot", "lots"], search_shard, columns
    )


def shortest_paths(tree: Tree, research: str) -> Rows:
    for hops, level in enumerate(_bfs_levels(tree, tree[research], set()), start=1):
        yield from ((research, prerequisite, hops) for prerequisite in level)


def detours(tree: Tree, research: str) -> Rows:
    """Find redundant edges by breadth-first search, keeping the two earliest first edges to reach each node."""
    direct_prerequisites = tree[research] - {research}
    first_edges = {
        prerequisite: {prerequisite} for prerequisite in direct_prerequisites
    }
    queue = deque(
        (prerequisite, prerequisite, 1)
        for prerequisite in direct_prerequisites
        if len(direct_prerequisites) > 1
    )
    while queue:
        node, via, hops = queue.popleft()
        for neighbour in tree[node]:
            reached_via = first_edges.setdefault(neighbour, set())
            if (
                neighbour != research
                and len(reached_via) < 2
                and via not in reached_via
            ):
                reached_via.add(via)
                queue.append((neighbour, via, hops + 1))
                if neighbour in direct_prerequisites:
                    yield research, neighbour, hops + 1


def tiers(tree: Tree) -> Rows:
    sorter = TopologicalSorter(tree)
    # After a CycleError, the sorter still returns every node that is not blocked by a cycle.
    with suppress(CycleError):
        sorter.prepare()
    blocked, previous_tier = set(tree), set()
    for tier, ready in enumerate(iter(sorter.get_ready, ())):
        yield from (
            (node, False, tier, min(tree[node] & previous_tier, default=None))
            for node in ready
        )
        sorter.done(*ready)
        previous_tier = set(ready)
        blocked -= previous_tier
    yield from ((research, True, None, None) for research in blocked)


def cycles(tree: Tree) -> Rows:
    """Find cyclic components with Kosaraju's algorithm, searching the reversed graph in reverse postorder."""
    reversed_graph: Tree = {research: set() for research in tree}
    for research, direct_prerequisites in tree.items():
        for prerequisite in direct_prerequisites:
            reversed_graph[prerequisite].add(research)
    visited: set[str] = set()
    for start in reversed(list(_dfs_postorder(tree))):
        component = set().union(*_bfs_levels(reversed_graph, {start}, visited))
        if tree[start] & component:
            cycle_id = min(component)
            yield from ((research, cycle_id, len(component)) for research in component)


def _apply_per_tree(
    edges: DataFrame, keys: list[str], walk: Callable[..., Rows], columns: str
) -> DataFrame:
    """Call ``walk`` with each group's tree and the keys after ``game_name``, streaming its rows in batches."""
    schema = StructType.fromDDL(f"game_name string, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def traverse_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        game_name, *extra_keys = key
        tree: Tree = {}
        for batch in batches:
            edge_columns = batch.select(["research", "prerequisite"]).to_pydict()
            for research, prerequisite in zip(*edge_columns.values()):
                tree.setdefault(research, set()).add(prerequisite)
                tree.setdefault(prerequisite, set())
        for rows in batched(
            walk(tree, *(extra_key.as_py() for extra_key in extra_keys)),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(
                [pa.repeat(game_name, len(rows)), *zip(*rows)], schema=arrow_schema
            )

    return (
        repartition_fixed(edges, *keys)
        .groupBy(*keys)
        .applyInArrow(traverse_group, schema)
    )


def _bfs_levels(
    tree: Tree, frontier: set[str], visited: set[str]
) -> Iterator[set[str]]:
    """Yield breadth-first search levels, skipping nodes in ``visited`` and updating it in place."""
    while frontier := frontier - visited:
        visited |= frontier
        yield frontier
        frontier = set().union(*(tree[research] for research in frontier))


def _dfs_postorder(tree: Tree) -> Iterator[str]:
    visited: set[str] = set()
    stack = [(research, False) for research in tree]
    while stack:
        research, finished = stack.pop()
        if finished:
            yield research
        elif research not in visited:
            visited.add(research)
            stack.append((research, True))
            stack.extend((prerequisite, False) for prerequisite in tree[research])
