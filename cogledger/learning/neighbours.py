"""Find each force's approximate nearest neighbours in other games, by production mix.

Forces are sorted by their most produced items and split into fixed-size cells, so similar forces
are co-located and many identical profiles cannot skew a cell. Consecutive cells are grouped into a
tree whose nodes store the minimum and maximum weight of each item below them. Each force first
searches its own cell and the nearest rows of the two adjacent cells. It then traverses the tree,
pruning nodes that cannot beat its worst match by more than the tolerance. Every reported similarity
is therefore exact, and at most the tolerance below that of the true neighbour at the same rank.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cogledger.functions.numbers import floor_div
from cogledger.learning.cell_search import find_top_matches
from cogledger.learning.profiles import build_profiles, l2_normalise
from cogledger.model import FORCE_KEY
from cogledger.operators.sizing import (
    SizedCheckpoint,
    lookup,
    checkpoint_with_size,
    add_row_numbers,
    checkpoint_rows,
)

_PAIR_KEY = (*FORCE_KEY, "other_game", "other_force")
_MATCH_SCHEMA = "game_name string, force string, other_game string, other_force string, similarity double"
_PROFILE_COLUMNS = (*FORCE_KEY, "names", "weights")
_BRANCHING_FACTOR = 8
_WEIGHT_BUCKETS = 16
_CELL_OVERLAP_FRACTION = 1 / 8
_FALLBACK_CELL = -1
# A force with a poor match first probes the cells with the highest upper bounds, pruning most others.
_POOR_MATCH_THRESHOLD = 0.95
_INITIAL_PROBES = 2


def similar_forces(
    latest: DataFrame, places: int = 5, tolerance: float = 0.02, cell_size: int = 256
) -> DataFrame:
    """Return each force's top ``places`` matches in other games, by cosine similarity of profiles."""
    profiles = build_profiles(latest).withColumn(
        "weights", l2_normalise(F.col("shares"))
    )
    members, count, _ = checkpoint_with_size(
        _assign_cells(profiles.select(*_PROFILE_COLUMNS), cell_size)
    )
    unsalted = members.withColumn("lot", F.lit(0))
    matches = checkpoint_rows(
        _search(unsalted, _add_cell_overlap(unsalted, count, cell_size), places)
    )
    candidates = members.unionByName(_build_fallback_cell(members, places))
    levels = None
    for max_nodes, cutoff in ((_INITIAL_PROBES, _POOR_MATCH_THRESHOLD), (None, 1)):
        with_thresholds = _add_match_thresholds(members, matches, places, tolerance)
        queries, query_count, _ = checkpoint_with_size(
            with_thresholds.filter(F.col("to_beat") < cutoff)
        )
        if not query_count:
            continue
        levels = levels or _build_bounds_tree(members, count, cell_size)
        fallback_probes = queries.filter("short").withColumn(
            "cell", F.lit(_FALLBACK_CELL)
        )
        probes = queries.join(
            _find_candidate_cells(queries, levels, max_nodes), list(FORCE_KEY)
        )
        probes, probe_count, _ = checkpoint_with_size(
            probes.unionByName(fallback_probes).select(*_PROFILE_COLUMNS, "cell")
        )
        if probe_count:
            all_matches = matches.unionByName(
                _search(*_salt_cells(probes, candidates, 4 * cell_size), places)
            )
            matches = checkpoint_rows(
                _keep_top_k(all_matches.dropDuplicates(list(_PAIR_KEY)), places).drop(
                    "place"
                )
            )
    return _keep_top_k(matches, places).select(
        *FORCE_KEY, "place", "other_game", "other_force", "similarity"
    )


def _assign_cells(forces: DataFrame, size: int) -> DataFrame:
    weight_buckets = F.transform(
        "weights", lambda weight: F.floor(weight * _WEIGHT_BUCKETS)
    )
    # Break ties by hash to interleave games, since a force cannot match within its own game.
    sort_keys = {
        "outline": F.arrays_zip("names", weight_buckets),
        "mixed": F.xxhash64(*FORCE_KEY),
    }
    numbered = add_row_numbers(
        forces.withColumns(sort_keys), [], list(sort_keys), "number"
    )
    return numbered.select(
        *_PROFILE_COLUMNS, "number", floor_div("number", size).alias("cell")
    )


def _add_cell_overlap(members: DataFrame, count: int, size: int) -> DataFrame:
    """Replicate boundary rows into the adjacent cell, as a boundary can separate similar forces."""
    row_number = F.col("number")
    overlap = int(size * _CELL_OVERLAP_FRACTION)
    bounds = F.greatest(row_number - overlap, F.lit(0)), F.least(
        row_number + overlap, F.lit(count - 1)
    )
    return members.withColumn(
        "cell", F.explode(F.sequence(*(F.floor(bound / size) for bound in bounds)))
    )


def _build_bounds_tree(
    members: DataFrame, count: int, cell_size: int
) -> list[SizedCheckpoint]:
    """Compute the node bounds for each tree level, from the root's children down to the cells."""
    levels = []
    while not levels or cell_size * _BRANCHING_FACTOR ** len(levels) < count:
        nodes = members.withColumn(
            "cell", floor_div("cell", _BRANCHING_FACTOR ** len(levels))
        )
        levels.insert(0, checkpoint_with_size(_compute_cell_bounds(nodes)))
    return levels


def _add_match_thresholds(
    members: DataFrame, matches: DataFrame, places: int, tolerance: float
) -> DataFrame:
    """Add each force's similarity threshold (``to_beat``) and a flag for too few matches (``short``)."""
    kth_similarity = F.when(F.count("*") == places, F.min("similarity")).alias("worst")
    return (
        members.withColumnRenamed("cell", "home")
        .join(matches.groupBy(*FORCE_KEY).agg(kth_similarity), list(FORCE_KEY), "left")
        .withColumns(
            {"short": F.isnull("worst"), "to_beat": F.zeroifnull("worst") + tolerance}
        )
    )


def _compute_cell_bounds(members: DataFrame) -> DataFrame:
    """Compute each item's ``low`` and ``high`` weight per cell, and the cell's ``sole_game``, if any."""
    sole_game = F.when(F.min("game_name") == F.max("game_name"), F.min("game_name"))
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("size"), sole_game.alias("sole_game")
    )
    return (
        members.select("cell", _explode_weights())
        .groupBy("cell", "name")
        .agg(
            F.count("*").alias("n"),
            F.min("weight").alias("low"),
            F.max("weight").alias("high"),
        )
        .join(cell_stats, "cell")
        .withColumn("low", F.expr("if(n = size, low, 0)"))
    )


def _find_candidate_cells(
    queries: DataFrame, levels: list[SizedCheckpoint], max_nodes: int | None
) -> DataFrame:
    """Find other cells that could improve each query's matches, limited to the top ``max_nodes`` if set."""
    weight = F.col("weight")
    box_gap = F.greatest(F.col("low") - weight, weight - F.col("high"), F.lit(0.0))
    # For unit vectors the cosine is 1 - d^2/2, and no member is closer than the node's bounding box.
    squared_distance = 1 - F.sum(weight * weight - box_gap * box_gap)
    upper_bound = F.least(1 - squared_distance / 2, F.sum(weight * F.col("high")))
    rank_window = Window.partitionBy(*FORCE_KEY).orderBy(
        F.desc("at_most"), F.xxhash64(*FORCE_KEY, "cell")
    )
    first_child = F.col("cell") * _BRANCHING_FACTOR
    children = F.explode(F.sequence(first_child, first_child + _BRANCHING_FACTOR - 1))

    frontier = queries.withColumn("cell", F.lit(0).cast("long"))
    for depth, bounds in enumerate(levels, 1):
        child_nodes = frontier.withColumn("cell", children)
        child_nodes = (
            child_nodes.filter("cell != home") if depth == len(levels) else child_nodes
        )
        entries = child_nodes.select(*FORCE_KEY, "to_beat", "cell", _explode_weights())
        nodes = (
            lookup(entries, bounds, ["cell", "name"], spread_by=FORCE_KEY)
            .filter("sole_game IS DISTINCT FROM game_name")
            .groupBy(*FORCE_KEY, "to_beat", "cell")
            .agg(upper_bound.alias("at_most"))
            .filter("at_most > to_beat")
        )
        if max_nodes:
            nodes = nodes.withColumn("turn", F.row_number().over(rank_window))
            nodes = nodes.filter(F.col("turn") <= max_nodes)
        nodes = checkpoint_rows(nodes.select(*FORCE_KEY, "cell"))
        frontier = queries.join(nodes, list(FORCE_KEY))
    return nodes


def _build_fallback_cell(members: DataFrame, places: int) -> DataFrame:
    """Build a cell of fallback candidates for forces that share items with too few other forces."""
    rank_in_game = F.row_number().over(Window.partitionBy("game_name").orderBy("force"))
    capped_per_game = (
        members.withColumn("nth", rank_in_game)
        .filter(F.col("nth") <= places)
        .drop("nth")
    )
    return (
        capped_per_game.orderBy(*FORCE_KEY)
        .limit(2 * places)
        .withColumn("cell", F.lit(_FALLBACK_CELL))
    )


def _salt_cells(
    visitors: DataFrame, hosts: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's ``visitors`` into buckets of about ``size``, replicating its ``hosts`` to each."""
    salt_counts = checkpoint_with_size(
        visitors.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("lots"))
    )
    visitors, hosts = (
        lookup(df, salt_counts, ["cell"], spread_by=FORCE_KEY)
        for df in (visitors, hosts)
    )
    return (
        visitors.withColumn("lot", F.pmod(F.xxhash64(*FORCE_KEY), "lots")),
        hosts.withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))),
    )


def _search(visitors: DataFrame, hosts: DataFrame, places: int) -> DataFrame:
    def group_by_salted_cell(df: DataFrame) -> GroupedData:
        columns = ["cell", "lot", *_PROFILE_COLUMNS]
        # Re-alias the columns to avoid ambiguous references when both sides are the same DataFrame.
        return df.select(*columns).toDF(*columns).groupBy("cell", "lot")

    cogrouped = group_by_salted_cell(visitors).cogroup(group_by_salted_cell(hosts))
    return cogrouped.applyInArrow(
        lambda left, right: find_top_matches(left, right, places), _MATCH_SCHEMA
    )


def _keep_top_k(matches: DataFrame, places: int) -> DataFrame:
    sort_keys = [F.desc("similarity"), "other_game", "other_force"]
    rank = F.row_number().over(Window.partitionBy(*FORCE_KEY).orderBy(*sort_keys))
    return matches.withColumn("place", rank).filter(F.col("place") <= places)


def _explode_weights() -> Column:
    return F.inline(F.arrays_zip("names", "weights")).alias("name", "weight")
