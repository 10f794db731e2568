"""Test results that have no exact SQL equivalent, using error bounds or round trips."""

import math

import pytest

from cogledger.operators import estimates, history
from cogledger.operators.analysis import ANALYSIS_COLUMNS
from cogledger.plans.estimates.queries import (
    approx_distinct_series,
    approx_stock_quantiles,
)
from cogledger.plans.inputs import read_stored_facts
from cogledger.plans.production.queries import store_analyzed_data
from cogledger.plans.statements import load_statement
from tests.support import assert_same_table, fact, facts, run_sql, tuples

parametrize_table_sets = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "odd_dir"]
)


@parametrize_table_sets
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = sorted(
        zip(
            *run_sql(load_statement("exact_distinct_series"), data_dir)
            .to_pydict()
            .values()
        )
    )
    for actual, expected in zip(
        tuples(approx_distinct_series(spark, data_dir)), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_sketches_from_separate_loads_are_mergeable(spark):
    loads = [
        [fact("SOLID/INPUT", name, "1") for name in names] for names in ("ab", "bc")
    ]
    first_df, second_df = (
        estimates.build_daily_sketches(facts(spark, rows)) for rows in loads
    )
    assert tuples(estimates.estimate_distinct_counts(first_df.union(second_df)))[0] == (
        "all",
        "all",
        4,
        1,
        1,
        3,
    )


@parametrize_table_sets
def test_approx_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT data_type, data_name, ig_tick // 216000, list(stock ORDER BY stock)
        FROM ({load_statement("stocks")}) WHERE data_type IN ('SOLID', 'FLUID') GROUP BY ALL"""
    exact_rows = sorted(zip(*run_sql(query, data_dir).to_pydict().values()))
    approx_rows = tuples(approx_stock_quantiles(spark, data_dir))
    for actual, (*key, stocks) in zip(approx_rows, exact_rows, strict=True):
        group_size = len(stocks)
        assert actual[:4] == (*key, group_size)
        for quantile, estimate in zip((0.1, 0.5, 0.9), actual[4:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * group_size))
            max_rank = min(group_size, math.ceil((quantile + 0.01) * group_size))
            assert stocks[min_rank - 1] <= estimate <= stocks[max_rank - 1]


def test_history_compaction_round_trips_all_imports(spark, odd_dir):
    duplicates_df = facts(spark, [fact("SOLID/INPUT", "cog", "1")] * 70_000)
    original_df = read_stored_facts(spark, odd_dir).union(duplicates_df)
    imports_df = original_df.select("game_name", "date").distinct()
    restored_df = history.restore_imports(history.compact(original_df), imports_df)
    assert_same_table(restored_df.toArrow(), original_df.toArrow())


def test_analysis_table_contains_all_measures(spark, odd_dir):
    actual_df = store_analyzed_data(spark, odd_dir)
    assert tuple(actual_df.columns) == ANALYSIS_COLUMNS
    numeric_df = actual_df.withColumn("value", actual_df["value"].cast("double"))
    assert_same_table(
        numeric_df.toArrow(), run_sql(load_statement("analysis_measures"), odd_dir)
    )
