"""Suggesting a force's next research from its tech tree and from what other forces chose.

Researches that the force's tree leaves open come first. Among equals, the one that more forces
took right after the force's own last research wins, and then the one that more forces finished.
Names that nobody ever finished, such as undefined prerequisites, are only a last resort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogledger.learning.evaluation import EvaluationResult, evaluate
from cogledger.model import FORCE_KEY
from cogledger.operators import research
from cogledger.operators.ordered import (
    previous,
    add_running_aggregates,
    sum_after,
    sum_before,
)
from cogledger.operators.research import COMPLETION_KEY
from cogledger.operators.sizing import (
    SizedCheckpoint,
    lookup,
    checkpoint_with_size,
    checkpoint_rows,
)

_PICK_COLUMNS = ("pick_1", "pick_2", "pick_3")


def backtest(latest: DataFrame) -> EvaluationResult:
    """Hold out the last research of each force with at least two, and recommend three candidates.

    The metrics are the hit rates of the recommendations and of a popularity baseline, which picks
    the three most completed researches that the force has not completed yet.
    """
    completions = add_running_aggregates(
        research.get_first_completions(latest),
        FORCE_KEY,
        ["ig_tick", "research"],
        earlier=sum_before(F.lit(1)),
        later=sum_after(F.lit(1)),
        after=previous("research"),
    )
    completions = checkpoint_rows(
        completions.withColumn("hidden", F.expr("later = 0 AND earlier > 0"))
    )
    train_df = completions.filter("NOT hidden")
    test_df = completions.filter("hidden")
    forces = test_df.select(*FORCE_KEY, "after", "earlier")
    candidates = _generate_candidates(train_df, forces, research.prerequisites(latest))

    ever_completed = F.col("finished") > 0
    model_picks = _select_top_picks(
        candidates,
        ever_completed.desc(),
        *map(F.desc, ["open", "followed", "finished"])
    )
    baseline_picks = _select_top_picks(
        candidates.filter(ever_completed), F.desc("finished")
    )
    eval_df = (
        test_df.select(*FORCE_KEY, F.col("research").alias("held_out"))
        .join(model_picks, list(FORCE_KEY), "left")
        .join(
            baseline_picks.withColumnRenamed("picks", "popular"),
            list(FORCE_KEY),
            "left",
        )
    )

    def is_hit(picks_col: str) -> Column:
        return F.coalesce(F.array_contains(picks_col, F.col("held_out")), F.lit(False))

    pick_columns = (
        F.get("picks", index).alias(name) for index, name in enumerate(_PICK_COLUMNS)
    )
    predictions, metrics = evaluate(
        eval_df.select(
            *FORCE_KEY,
            "held_out",
            *pick_columns,
            is_hit("picks").alias("hit"),
            "popular"
        ),
        hit_rate=F.avg(F.col("hit").cast("int")),
        hit_rate_of_most_finished=F.avg(is_hit("popular").cast("int")),
    )
    return EvaluationResult(predictions.drop("popular"), metrics)


def _generate_candidates(
    train_df: DataFrame, forces: DataFrame, edges: DataFrame
) -> DataFrame:
    """Generate each force's candidate researches, with the features used to rank them.

    ``forces`` holds each force's number of prior researches (``earlier``) and the last one (``after``).
    """
    completed = train_df.select(*COMPLETION_KEY, "ig_tick")
    tree_nodes = edges.selectExpr(
        "explode(array(research, prerequisite)) AS research", "0 AS n"
    )
    occurrences = tree_nodes.union(completed.selectExpr("research", "1"))
    completion_counts = checkpoint_with_size(
        occurrences.groupBy("research").agg(F.sum("n").alias("finished"))
    )
    transitions = train_df.dropna(subset="after").groupBy("after", "research")
    transition_counts = checkpoint_with_size(
        transitions.agg(F.count("*").alias("followed"))
    )

    available = research.find_available_researches(completed, edges).selectExpr(
        *COMPLETION_KEY, "true AS open"
    )
    candidates = (
        available.union(
            _get_top_ranked(forces, completion_counts, transition_counts).selectExpr(
                *COMPLETION_KEY, "false"
            )
        )
        .groupBy(*COMPLETION_KEY)
        .agg(F.bool_or("open").alias("open"))
        .join(completed, list(COMPLETION_KEY), "left_anti")
        .join(forces, list(FORCE_KEY))
    )
    candidates = lookup(
        candidates, completion_counts, ["research"], spread_by=FORCE_KEY
    )
    return checkpoint_rows(
        lookup(
            candidates,
            transition_counts,
            ["after", "research"],
            "left",
            spread_by=FORCE_KEY,
        )
    )


def _get_top_ranked(
    forces: DataFrame,
    completion_counts: SizedCheckpoint,
    transition_counts: SizedCheckpoint,
) -> DataFrame:
    """Return each force's top researches by overall popularity and by transitions from its last one.

    For a force with n completed researches, the best three candidates are within the first n + 3
    entries of a ranking, which avoids a cross join of forces and researches.
    """
    ranking_key = ["overall", "after"]
    overall_key_values = {"overall": F.lit(True), "after": F.lit("")}

    def union_rankings(transition_df: DataFrame, overall_df: DataFrame) -> DataFrame:
        tagged_df = transition_df.withColumn("overall", F.lit(False))
        return tagged_df.unionByName(overall_df.withColumns(overall_key_values))

    entries = union_rankings(
        transition_counts.rows.join(completion_counts.join_side(), "research"),
        completion_counts.rows.withColumn("followed", F.col("finished")),
    ).selectExpr(*ranking_key, "-followed AS first", "-finished AS second", "research")
    ranks = add_running_aggregates(
        entries,
        ranking_key,
        ["first", "second", "research"],
        (1,),
        rank=sum_before(F.lit(1)),
    )
    required_ranks = F.explode(
        F.sequence(F.lit(0), F.col("earlier") + len(_PICK_COLUMNS) - 1)
    )
    lookup_keys = union_rankings(forces, forces).withColumn("rank", required_ranks)
    return lookup(lookup_keys, ranks, [*ranking_key, "rank"], spread_by=FORCE_KEY)


def _select_top_picks(candidates: DataFrame, *order_by: Column) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*FORCE_KEY).orderBy(*order_by, "research")
    )
    top_candidates = candidates.withColumn("place", rank).filter(
        F.col("place") <= len(_PICK_COLUMNS)
    )
    sorted_picks = F.sort_array(F.collect_list(F.struct("place", "research")))
    return top_candidates.groupBy(*FORCE_KEY).agg(
        sorted_picks["research"].alias("picks")
    )
