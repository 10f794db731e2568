"""Reports on the researches that forces complete and what they unlock.

Prerequisites and unlocks come from the tech file and apply to the whole game, regardless of the
force and tick on their facts. One game can have a very large number of forces, which skews the join
key, so every join from forces to their game's tech tree uses ``lookup``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogledger.functions.kinds import all_not_null, has_value
from cogledger.model import FORCE_KEY, MATERIAL_TYPES
from cogledger.operators.counters import select_amounts
from cogledger.operators.ordered import (
    exact_percentiles,
    previous,
    add_running_aggregates,
    sum_before,
)
from cogledger.operators.sizing import lookup, checkpoint_rows, repartition_fixed

COMPLETION_KEY = (*FORCE_KEY, "research")
RESEARCH = ("game_name", "research")


def select_completion_facts(latest_df: DataFrame) -> DataFrame:
    """Return every ``research`` completion fact, including duplicates."""
    completions_df = latest_df.filter(
        has_value("RESEARCH", "COMPLETED") & all_not_null(FORCE_KEY)
    )
    return completions_df.select(
        *FORCE_KEY, F.col("value").alias("research"), "ig_tick"
    )


def get_first_completions(latest_df: DataFrame) -> DataFrame:
    """Deduplicate completions to the earliest tick per force and research."""
    return (
        select_completion_facts(latest_df)
        .groupBy(*COMPLETION_KEY)
        .agg(F.min("ig_tick").alias("ig_tick"))
    )


def prerequisites(latest_df: DataFrame) -> DataFrame:
    """Return the distinct (``research``, ``prerequisite``) edges of each game's tech tree.

    The result is checkpointed because it is small relative to the facts and is read many times.
    """
    facts_df = latest_df.filter(has_value("RESEARCH", "PREREQUISITE"))
    edges_df = facts_df.selectExpr(
        "game_name", "data_name AS research", "value AS prerequisite"
    )
    return checkpoint_rows(edges_df.distinct())


def list_tree_researches(edges_df: DataFrame) -> DataFrame:
    """Return every node of each game's tech tree with its number of ``prerequisites``."""
    endpoints_df = edges_df.select(
        "game_name", F.posexplode(F.array("prerequisite", "research"))
    )
    endpoints_df = endpoints_df.toDF("game_name", "needs", "research")
    return endpoints_df.groupBy(*RESEARCH).agg(F.sum("needs").alias("prerequisites"))


def unlocks(latest_df: DataFrame) -> DataFrame:
    """Return the distinct items and fluids (``kind``, ``target``) that each ``research`` unlocks."""
    facts_df = latest_df.filter(has_value("UNLOCKED", MATERIAL_TYPES))
    unlocks_df = facts_df.select("game_name", "data_name", "data_subtype", "value")
    return unlocks_df.toDF(*RESEARCH, "kind", "target").distinct()


def build_timeline(latest_df: DataFrame) -> DataFrame:
    """Number each force's researches in completion order, with the ticks since the previous one."""
    completions_df = select_completion_facts(latest_df).groupBy(*COMPLETION_KEY)
    completions_df = completions_df.agg(
        F.min("ig_tick").alias("ig_tick"), F.count("*").alias("times_logged")
    )
    timeline_df = add_running_aggregates(
        completions_df,
        FORCE_KEY,
        ["ig_tick", "research"],
        earlier=sum_before(F.lit(1)),
        prev_research=previous("research"),
        prev_tick=previous("ig_tick"),
    )
    return timeline_df.select(
        *COMPLETION_KEY,
        "ig_tick",
        (F.col("earlier") + 1).alias("step_no"),
        "prev_research",
        (F.col("ig_tick") - F.col("prev_tick")).alias("ticks_taken"),
        "times_logged",
    )


def compute_completion_percentiles(latest_df: DataFrame) -> DataFrame:
    """Compute each research's adoption and completion tick percentiles across all games."""
    completions_df = checkpoint_rows(get_first_completions(latest_df))
    researching_force_count = completions_df.agg(F.count_distinct(*FORCE_KEY)).scalar()
    stats_df = completions_df.groupBy("research").agg(
        F.count("*").alias("forces"),
        F.count_distinct("game_name").alias("games"),
        F.min("ig_tick").alias("min_tick"),
        F.max("ig_tick").alias("max_tick"),
    )
    fractions = {"p10_tick": 0.1, "median_tick": 0.5, "p90_tick": 0.9}
    return stats_df.join(
        exact_percentiles(completions_df, ["research"], "ig_tick", fractions),
        "research",
    ).select(
        "research",
        "forces",
        "games",
        (F.col("forces") / researching_force_count).alias("adoption"),
        "min_tick",
        *fractions,
        "max_tick",
    )


def find_available_researches(
    completions_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Find what each force with at least one completion can research next, and since which tick."""
    nodes_df = list_tree_researches(edges_df)
    completions_df = repartition_fixed(completions_df, *FORCE_KEY)
    requirements_df = edges_df.join(nodes_df, list(RESEARCH))
    completed_prereqs_df = completions_df.withColumnRenamed("research", "prerequisite")
    ready_df = (
        lookup(
            completed_prereqs_df,
            requirements_df,
            ["game_name", "prerequisite"],
            spread_by=["force"],
        )
        .groupBy(*COMPLETION_KEY, "prerequisites")
        .agg(F.count("*").alias("met"), F.max("ig_tick").alias("ready_tick"))
        .filter(F.col("met") == F.col("prerequisites"))
        .drop("met")
    )
    roots_df = nodes_df.filter(F.col("prerequisites") == 0)
    force_roots_df = lookup(
        completions_df.select(*FORCE_KEY).distinct(),
        roots_df,
        ["game_name"],
        spread_by=["force"],
    )
    candidates_df = ready_df.unionByName(force_roots_df, allowMissingColumns=True)
    return candidates_df.join(completions_df, list(COMPLETION_KEY), "left_anti")


def find_order_violations(latest_df: DataFrame) -> DataFrame:
    """Find completed researches with a prerequisite that the force completed later or not at all."""
    completions_df = get_first_completions(latest_df)
    requirements_df = lookup(
        completions_df, prerequisites(latest_df), RESEARCH, spread_by=["force"]
    )
    completed_prereqs_df = completions_df.toDF(
        *FORCE_KEY, "prerequisite", "prerequisite_tick"
    )
    prereq_tick = F.col("prerequisite_tick")
    problem = F.when(prereq_tick.isNull(), "missing").when(
        prereq_tick > F.col("ig_tick"), "later"
    )
    checked_df = requirements_df.join(
        completed_prereqs_df, [*FORCE_KEY, "prerequisite"], "left"
    ).select(
        *COMPLETION_KEY,
        "prerequisite",
        F.col("ig_tick").alias("research_tick"),
        prereq_tick,
        problem.alias("problem"),
    )
    return checked_df.filter(F.col("problem").isNotNull())


def earned_unlocks(latest_df: DataFrame) -> DataFrame:
    """Return each force's unlocked items and fluids, with the research that first unlocked them."""
    unlocked_df = lookup(
        get_first_completions(latest_df),
        unlocks(latest_df),
        RESEARCH,
        spread_by=["force"],
    )
    first_unlock = F.min(
        F.struct(F.col("ig_tick").alias("unlock_tick"), "research")
    ).alias("first")
    unlock_key = [*FORCE_KEY, "kind", "target"]
    return (
        unlocked_df.groupBy(*unlock_key)
        .agg(first_unlock)
        .select(*unlock_key, "first.*")
    )


def unlock_to_production_lag(latest_df: DataFrame) -> DataFrame:
    """Compute the mean lag from unlock to first production for each item and fluid."""
    first_production_df = (
        select_amounts(latest_df, MATERIAL_TYPES, "INPUT")
        .filter(F.col("amount") > 0)
        .groupBy(
            *FORCE_KEY,
            F.col("data_type").alias("kind"),
            F.col("data_name").alias("target"),
        )
        .agg(F.min("ig_tick").alias("start_tick"))
    )
    lag_ticks = F.col("start_tick") - F.col("unlock_tick")
    return (
        earned_unlocks(latest_df)
        .join(first_production_df, [*FORCE_KEY, "kind", "target"], "left")
        .groupBy("kind", "target")
        .agg(
            F.count("*").alias("unlocked"),
            F.count(lag_ticks).alias("started"),
            F.count_if(lag_ticks < 0).alias("started_early"),
            F.avg(lag_ticks).alias("mean_lag_ticks"),
        )
    )


def combat_bonus_totals(latest_df: DataFrame) -> DataFrame:
    """Compute running totals of turret-attack and gun-speed bonuses over game time.

    Duplicates are counted, since two researches can grant the same bonus in the same second.
    """
    bonus_key = [*FORCE_KEY, "data_subtype", "data_name"]
    grants_df = (
        select_amounts(latest_df, "UNLOCKED", ("TURRET_ATTACK", "GUN_SPEED"))
        .groupBy(*bonus_key, "ig_tick")
        .agg(F.count("*").alias("grants"), F.sum("amount").alias("added"))
    )
    cumulative_df = add_running_aggregates(
        grants_df, bonus_key, ["ig_tick"], before=sum_before("added")
    )
    return cumulative_df.withColumn("total", F.col("before") + F.col("added")).drop(
        "before"
    )


def summarize_openings(latest_df: DataFrame, max_length: int = 5) -> DataFrame:
    """Summarize the frequency and completion time of each opening research sequence across all games."""
    force_window = Window.partitionBy(*FORCE_KEY).orderBy("ig_tick", "research")
    steps_df = get_first_completions(latest_df).withColumn(
        "opening_length", F.row_number().over(force_window)
    )
    steps_df = steps_df.filter(F.col("opening_length") <= max_length)
    openings_df = (
        steps_df.withColumn(
            "opening", F.array_join(F.collect_list("research").over(force_window), ";")
        )
        .groupBy("opening_length", "opening")
        .agg(
            F.count("*").alias("forces"),
            F.min("ig_tick").alias("best_tick"),
            F.avg("ig_tick").alias("mean_tick"),
        )
    )
    # One row per length, so at most ``max_length`` rows are broadcast.
    length_counts_df = F.broadcast(
        steps_df.groupBy("opening_length").agg(F.count("*").alias("reached"))
    )
    share = (F.col("forces") / F.col("reached")).alias("share")
    return openings_df.join(length_counts_df, "opening_length").select(
        "opening_length", "opening", "forces", share, "best_tick", "mean_tick"
    )
