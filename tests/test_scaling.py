"""Test the query plans and operators that distribute large and skewed inputs across tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cogledger import settings
from cogledger.model import SIDES
from cogledger.operators import history, ordered, production, quality, sizing
from cogledger.operators.balances import compute_balance
from cogledger.operators.parsing import parse_imports
from cogledger.plans.registry import discover_jobs
from cogledger.sources.tables import read_table
from tests.support import assert_same_table, configured, fact, facts, tuples

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on key 0 and unevenly spaced positions."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key",
        "(id - 1000) * (id - 1000) * (id - 1000) * 1000003 AS position",
        "pmod(hash(id), 200) - 100 AS value",
    )


@pytest.fixture
def many_facts(spark):
    """Yield 20,000 facts across 200 forces, with a target of 500 rows per task."""
    rows = [
        fact("SOLID/INPUT", "cog", str(1 + tick // 50), tick, force=str(force))
        for force in range(200)
        for tick in range(100)
    ]
    with configured(spark, {"spark.cogledger.rowsPerTask": 500}):
        yield facts(spark, rows)


def test_views_push_down_filters_and_prune_columns(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["unlocked_items"](spark, sample_dir))
    assert "EqualTo(data_type,UNLOCKED), EqualTo(data_subtype,SOLID)" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "value:string" not in plan_of(JOBS["forces"](spark, sample_dir))


def test_parsing_runs_once_without_shuffles_or_python_udfs(spark, sample_dir, plan_of):
    logs_df, tech_df = (
        read_table(spark, sample_dir, name) for name in ("log_lines", "tech_lines")
    )
    parsed = parse_imports(logs_df, tech_df)
    plan = plan_of(parsed.facts) + plan_of(parsed.rejections)
    assert not re.search(
        r"Exchange hashpartitioning|Python|Filter .*lambdafunction", plan
    )


@pytest.mark.parametrize(
    "name", ["logs_to_balances", "scalar_series", "dangling_prerequisites"]
)
def test_filters_on_parsed_facts_do_not_repeat_parsing(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        r"Filter .*lambdafunction", plan_of(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "production_rates",
        "hourly_production",
        "production_stalls",
        "top_produced_items",
        "stock_at_research",
        "research_timeline",
        "combat_bonus_totals",
    ],
)
def test_time_series_jobs_scan_facts_once(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_readings_and_stall_runs_share_one_shuffle_with_bounded_partitions(
    many_facts, plan_of
):
    stalls_df = production.stalls(many_facts)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", plan_of(stalls_df)
    )
    assert len(partition_counts) == 2 and int(partition_counts[-1]) >= 30
    assert Counter(tuples(stalls_df, "start_tick", "readings")) == {
        (0, 50): 200,
        (50, 50): 200,
    }


def test_balance_key_audit_bounds_partition_size(many_facts):
    counts_df = (
        quality.balance_key_audit(many_facts).groupBy(F.spark_partition_id()).count()
    )
    counts = [count for _, count in counts_df.collect()]
    assert sum(counts) == 20_000 and max(counts) < 1000


def test_history_compaction_shuffles_once(many_facts, plan_of):
    assert plan_of(history.compact(many_facts)).count("Exchange hashpartitioning") == 1


def test_restoring_compacted_history_adds_no_shuffle(many_facts, plan_of):
    imports_df = many_facts.select("game_name", "date").distinct()
    restored_df = history.restore_imports(history.compact(many_facts), imports_df)
    assert plan_of(restored_df).count("Exchange hashpartitioning") == 1
    assert tuples(restored_df) == tuples(many_facts)


def test_history_compaction_bounds_input_split_size(spark, tmp_path, monkeypatch):
    num_rows = 2000 * spark.sparkContext.defaultParallelism
    facts_df = facts(
        spark, [fact("SOLID/INPUT", "cog", "1", tick) for tick in range(num_rows)]
    )
    facts_df.coalesce(1).write.option("maxRecordsPerFile", 250).parquet(
        f"{tmp_path}/raw_data.parquet"
    )

    def count_rows_per_split(df):
        return df.groupBy(F.spark_partition_id().alias("split")).count()

    monkeypatch.setattr(history, "compact", count_rows_per_split)
    with configured(spark, {settings.ROWS_PER_TASK.key: 125}):
        counts = [
            count
            for _, count in JOBS["compact_history"](spark, str(tmp_path)).collect()
        ]
    assert sum(counts) == num_rows and max(counts) <= 500
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_import_sizes_does_not_shuffle_colocated_facts(spark, plan_of):
    rows = [
        fact("SOLID/INPUT", "cog", value, game=g)
        for g in ("a", None)
        for value in ("", None)
    ]
    facts_df = facts(
        spark, [*rows, *rows, fact("FLUID/INPUT", "oil", "1", 120, game="a")]
    )
    colocated_df, distributed_df = map(
        history.import_sizes, (facts_df.coalesce(1), facts_df.repartition(5))
    )
    assert "data_name" not in plan_of(colocated_df)
    for sizes_df in (colocated_df, distributed_df):
        assert tuples(sizes_df.drop("date")) == [
            (None, 4, 2, 2, 60),
            ("a", 5, 3, 2, 120),
        ]


def test_repartition_by_size_distributes_hot_key(spark, tight_limits):
    df = sizing.repartition_by_size(spark.range(20_000).selectExpr("0 AS key"), "key")
    partition_sizes = tuples(df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism


def test_balance_uses_skew_join_for_hot_key(spark, plan_of):
    rows = [
        fact(f"SOLID/{side}", str(n), "1")
        for side in ("INPUT", "OUTPUT")
        for n in range(40)
    ]
    facts_df = facts(
        spark, rows + [fact("SOLID/OUTPUT", "0", str(value)) for value in range(20_000)]
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, small_partition_conf):
        assert "SortMergeJoin(skew=true)" in plan_of(
            compute_balance(facts_df.repartition(4), "SOLID")
        )


@pytest.mark.parametrize("values", [3000, 1])
def test_balance_distributes_hot_key_pairs_with_default_settings(spark, values):
    hot_rows = [
        fact(f"SOLID/{side}", "cog", str(n % values))
        for side in SIDES
        for n in range(3000)
    ]
    other_rows = [
        fact("SOLID/INPUT", "rod", "9"),
        *[fact("SOLID/OUTPUT", "rod", None)] * 2,
    ]
    by_partition = compute_balance(
        facts(spark, hot_rows + other_rows), "SOLID"
    ).groupBy(F.spark_partition_id())
    totals_df = by_partition.agg(F.count("*"), F.sum(F.col("stock") ** 2)).fillna(0)
    _, counts, sums_of_squares = zip(*totals_df.collect())
    assert sum(counts) == 9_000_002 and max(counts) < 5_000_000
    assert sum(sums_of_squares) == 9_000_000 * (values**2 - 1) / 6


def test_logs_are_parsed_once_for_loads_and_balances(spark, sample_dir, plan_of):
    logs_df, tech_df = (
        read_table(spark, sample_dir, name) for name in ("log_lines", "tech_lines")
    )
    assert (
        plan_of(parse_imports(logs_df, tech_df).outcomes).count(
            "Generate posexplode(slice("
        )
        == 2
    )
    assert "posexplode" not in plan_of(JOBS["logs_to_balances"](spark, sample_dir))


@pytest.mark.parametrize("view", ["outcomes", "quarantine"])
def test_rejected_lines_require_no_extra_scan(spark, odd_dir, plan_of, view):
    logs_df, tech_df = (
        read_table(spark, odd_dir, name) for name in ("log_lines", "tech_lines")
    )
    assert (
        plan_of(getattr(parse_imports(logs_df, tech_df), view)).count("FileScan") == 2
    )


def test_row_numbers_are_consecutive_with_ties(spark, skewed):
    df = skewed.selectExpr("key", "sign(value) AS value")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = sizing.add_row_numbers(df, ["key"], ["value"], "number")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value")) - 1
    assert tuples(actual_df) == tuples(df.select("*", row_number))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, plan_of, how):
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS detail")
    expected = tuples(skewed.join(lookup_df, "key", how))
    for broadcast_bytes, expect_salted in [(10_000, False), (1000, True)]:
        conf = {
            settings.BROADCAST_BYTES.key: broadcast_bytes,
            settings.ROWS_PER_KEY.key: 100,
        }
        with configured(spark, conf):
            joined_df = sizing.lookup(
                skewed, lookup_df, ["key"], how, spread_by=["position"]
            )
        assert ("_salt" in plan_of(joined_df)) == expect_salted
        assert tuples(joined_df) == expected


def test_salted_lookup_distributes_hot_key(spark, skewed, tight_limits):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = sizing.lookup(
            skewed, spark.range(1).toDF("key"), ["key"], spread_by=["position"]
        )
        partition_sizes = tuples(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < (400,)


def test_materialized_df_joins_its_source_with_aqe_disabled(spark, odd_dir):
    expected = tuples(JOBS["tech_tree_changes"](spark, odd_dir))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert tuples(JOBS["tech_tree_changes"](spark, odd_dir)) == expected


@pytest.mark.parametrize("name", ["read_lines", "stock_at_research", "similar_forces"])
def test_recomputed_stages_are_deterministic(spark, odd_dir, tight_limits, name):
    df = JOBS[name](spark, odd_dir)
    expected = Counter(df.collect())
    # Simulate executor loss by unregistering the executor's shuffle output, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(df.collect()) == expected


def test_split_by_size_separates_oversized_groups(spark, skewed):
    assert sizing.split_by_size(skewed, ["key"], settings.GROUP_ROWS)[1] is None
    with configured(spark, {settings.GROUP_ROWS.key: 100}):
        small_df, oversized_df = sizing.split_by_size(
            skewed, ["key"], settings.GROUP_ROWS
        )
    assert tuples(oversized_df) == tuples(skewed.filter("key = 0"))
    assert tuples(small_df) == tuples(skewed.filter("key != 0"))


@pytest.mark.parametrize("widths", [(1,), (10**14,), ordered.POSITION_BLOCK_WIDTHS])
def test_blockwise_running_aggregates_match_window_functions(skewed, widths):
    sparse_value = F.when(F.col("value") > 90, F.col("value"))
    actual_df = ordered.add_running_aggregates(
        skewed,
        ["key"],
        ["position"],
        widths,
        last_rare=ordered.previous(sparse_value),
        before=ordered.sum_before("value"),
        after=ordered.sum_after("value"),
        least_rare=ordered.min_after(sparse_value),
    )
    window = Window.partitionBy("key").orderBy("position")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        F.last(sparse_value, ignorenulls=True).over(preceding),
        F.zeroifnull(F.sum("value").over(preceding)),
        F.zeroifnull(F.sum("value").over(following)),
        F.min(sparse_value).over(following),
    )
    assert tuples(actual_df, *skewed.columns, *actual_df.columns[-4:]) == tuples(
        expected_df
    )


def test_exact_percentiles_match_builtin_percentile(skewed):
    fractions = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    builtin_aggs = (
        F.percentile("value", fraction).alias(name)
        for name, fraction in fractions.items()
    )
    actual_df = ordered.exact_percentiles(skewed, ["key"], "value", fractions)
    assert_same_table(
        actual_df.toArrow(), skewed.groupBy("key").agg(*builtin_aggs).toArrow()
    )


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(8):
        df = sizing.checkpoint_rows(df.join(df.toDF("id"), "id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
    assert tuples(df) == [(0,), (1,), (2,)]
