"""Test join-based and single-task tech tree traversal on edge-case graphs."""

import random

import pytest

from cogledger import settings
from cogledger.operators.techtree import reports
from cogledger.plans.statements import load_statement
from cogledger.plans.techtree import queries
from tests.support import (
    assert_same_table,
    configured,
    fact,
    make_df,
    run_sql,
    tuples,
    write_tables,
)

EDGE_SCHEMA = "game_name string, research string, prerequisite string"


@pytest.fixture(scope="module")
def trees_dir(tmp_path_factory):
    rng = random.Random(0)
    edges_by_game = {
        "self": ["aa", "ab", "ca"],
        "shortcut": ["ab", "bc", "cd", "de", "ef", "af"],
        "back through the edge": ["ab", "ba", "ac"],
        "two cycles and a bridge": ["bc", "cb", "ca", "ad", "de", "ed"],
        "figure of eight": ["ab", "ba", "bc", "cd", "db"],
        **{
            f"random {n}": [rng.choices("abcdefgh", k=2) for _ in range(n)]
            for n in range(4, 30)
        },
    }
    rows = [
        fact("RESEARCH/PREREQUISITE", *edge, game=game)
        for game in edges_by_game
        for edge in edges_by_game[game]
    ]
    return write_tables(tmp_path_factory.mktemp("trees"), raw_data=rows)


@pytest.mark.parametrize("limit", [1, 1000], ids=["with joins", "in a task"])
@pytest.mark.parametrize(
    "job",
    [
        queries.prerequisite_closure,
        queries.research_tiers,
        queries.prerequisite_cycles,
        queries.redundant_prerequisites,
    ],
)
def test_graph_traversals_match_reference_sql(spark, trees_dir, job, limit):
    with configured(
        spark, {settings.GROUP_ROWS.key: limit, settings.SEARCH_EDGES.key: 8}
    ):
        actual = job(spark, trees_dir).toArrow()
    assert_same_table(actual, run_sql(load_statement(job.__name__), trees_dir))


def make_chain_edges(length):
    return [("alpha", f"{i + 1:05}", f"{i:05}") for i in range(length)]


def test_single_task_traversal_has_no_depth_limit(spark):
    assert tuples(
        reports.assign_tiers(make_df(spark, make_chain_edges(5000), EDGE_SCHEMA)),
        "tier",
    )[-1] == (5000,)
    cycle_df = make_df(
        spark, [*make_chain_edges(5000), ("alpha", "00000", "05000")], EDGE_SCHEMA
    )
    assert (
        tuples(reports.find_cycles(cycle_df), "cycle_id", "cycle_size")
        == [("00000", 5001)] * 5001
    )


def test_join_based_transitive_closure_handles_long_chain(spark):
    with configured(spark, {settings.GROUP_ROWS.key: 1}):
        actual = tuples(
            reports.compute_transitive_closure(
                make_df(spark, make_chain_edges(150), EDGE_SCHEMA)
            )
        )
    assert actual == [
        ("alpha", f"{a:05}", f"{b:05}", a - b) for a in range(151) for b in range(a)
    ]
