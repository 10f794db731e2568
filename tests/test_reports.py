"""Test each report on a small synthetic dataset against hand-calculated results.

The time series cross game-day boundaries, where processing is split into blocks. They include
ties, nulls, duplicates and an older import that must be ignored.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from cogledger.model import TICKS_PER_DAY as DAY
from cogledger.model import TICKS_PER_HOUR as HOUR
from cogledger.plans.registry import discover_jobs
from tests.support import DATE, fact, tuples, write_tables

EARLIER = DATE - timedelta(1)
EARLIEST = DATE - timedelta(2)
PLAYER = ("alpha", "player")
RIVAL = ("alpha", "rival")


def series(kind, name, readings, **kwargs):
    return [fact(kind, name, value, tick, **kwargs) for tick, value in readings]


def done(research, tick, **kwargs):
    return fact("RESEARCH/COMPLETED", "RESEARCH", research, tick, **kwargs)


def needs(research, prerequisite, **kwargs):
    return fact(
        "RESEARCH/PREREQUISITE", research, prerequisite, force="neutral", **kwargs
    )


def make_line_rows(lines, game="alpha"):
    return [(game, DATE, 5_000_000 * i, line) for i, line in enumerate(lines)]


# Cog stock is 6, -2, -5 and 6 at the start of days 0 to 3; oil stock is 9, then 3.
STOCK_TABLES = {
    "raw_data": [
        *series(
            "SOLID/INPUT", "cog", [(0, "6"), (0, "2"), (DAY, "8k"), (2 * DAY, "8")]
        ),
        *series("SOLID/INPUT", "cog", [(3 * DAY, "20"), (3 * DAY + HOUR, None)]),
        *series(
            "SOLID/OUTPUT",
            "cog",
            [(0, "x"), (DAY, "10"), (2 * DAY, "13"), (3 * DAY, "14")],
        ),
        *series("FLUID/INPUT", "oil", [(0, "9"), (HOUR, "9"), (HOUR + 3600, "4")] * 2),
        *series("FLUID/OUTPUT", "oil", [(0, "0"), (HOUR, "6")]),
        *(done("a", DAY), done("b", 3 * DAY - 60), done("b", 4 * DAY), done(None, 0)),
        fact("LAUNCHED/None", "probe", "2"),
        fact("SOLID/INPUT", "cog", "999", 0, date=EARLIER),
    ]
}
RATE_TABLES = {
    "raw_data": [
        # Per-minute gains of 1, 2, 3, 4, 5, 6, 7 and 100: median 4.5, median absolute deviation 2.
        *(
            fact("SOLID/INPUT", "g", str(total), DAY + 3600 * minute)
            for minute, total in enumerate([0, 1, 3, 6, 10, 15, 21, 28, 128], -4)
        ),
        *(fact("SOLID/INPUT", name, "16") for name in "fedcbaXY"),
        fact("SOLID/INPUT", "none", "0"),
        *series(
            "KILLS/INPUT", "bug", [(0, "0"), (3600, "4"), (7200, "10"), (DAY, "9")]
        ),
        *series(
            "EVOLUTION/INPUT",
            "EVOLUTION",
            [(7200, "0.1"), (7200, "0.35"), (9000, "1.2")],
        ),
        *series(
            "UNLOCKED/GUN_SPEED",
            "gun",
            [(0, "0.5"), (0, "0.5"), (60, None), (DAY, "2")],
        ),
    ]
}
TECH_TREE_TABLES = {
    "raw_data": [
        *(needs(*edge) for edge in ("ba", "ba", "ca", "db", "dc", "ee", ("b", None))),
        *(fact("UNLOCKED/SOLID", research, "cog") for research in "ab"),
        fact("UNLOCKED/FLUID", "d", "gas"),
        *(done("b", 120), done("a", 120), done("a", 600), done("c", DAY + 120)),
        *(done("d", 60, force="rival"), done("b", 320, force="rival")),
        *series("SOLID/INPUT", "cog", [(0, "0"), (420, "1")]),
        fact("SOLID/INPUT", "cog", "1", 220, force="rival"),
    ]
}
IMPORT_TABLES = {
    "raw_data": [
        *(
            fact("SOLID/INPUT", "cog", "1", date=EARLIEST),
            needs("b", "a", date=EARLIEST),
        ),
        *[fact("SOLID/INPUT", "cog", value, date=EARLIER) for value in ("1", None)] * 2,
        *[fact("SOLID/OUTPUT", "cog", "12k", date=EARLIER)] * 2,
        *(
            fact("SOLID/INPUT", "cog", "1"),
            fact("SOLID/OUTPUT", "cog", "", 180),
            needs("c", "a"),
        ),
        *(
            needs("c", "a", game="Beta"),
            needs("c", "a", game="Beta"),
            needs("c", "b", game="7"),
        ),
    ]
}
LOG = [
    "0:0:1.0: ;x;player;ROCKETS;0.5;n:0;a:b:c",
    "0:0:5.0: ;x;player;SOLID;INPUT;lost:1;ROCKETS;1",
    "junk",
    "0:0:2.0: ;x;rival;ROCKETS;2;SOLID;INPUT;ROCKETS;3",
    "0:0:2.0: ;x;rival",
]
TECH_LINES = [
    "r:b;prerequisites-researches;a;z;z",
    "r:B;prerequisites-researches;z;y",
    "r:a",
    "y",
]
LINE_TABLES = {
    "log_lines": make_line_rows(LOG)
    + make_line_rows(["0:0:2.0: ;x;solo;ROCKETS;1"], game="beta"),
    "tech_lines": make_line_rows(TECH_LINES),
    "raw_data": [
        *(
            fact("SOLID/INPUT", "old", "1", tick, date=EARLIER)
            for tick in (0, 60, 300, 360, 420)
        ),
        *series("SOLID/INPUT", "cut", [(420, None), (420, None)]),
        needs("b", "a", tick=0),
    ],
    "upload_files": [("log", "a\r\n\rb"), ("tech", ""), ("ended", "a\n")],
    "import_requests": [
        (1, DATE, "", "log", "tech"),
        (2, DATE, "", "ended", "tech"),
        (3, DATE, "", "LOG", "nothing"),
        (4, DATE, None, "log", None),
        (5, DATE, "alpha", "log", "tech "),
        (6, DATE, "alpha", "log", "log"),
    ],
}

# Job name -> (input tables, columns to compare, expected rows).
CASES = {
    "current_stock": (
        STOCK_TABLES,
        "data_name ig_tick input_amount output_amount stock peak_stock peak_tick",
        [("cog", 3 * DAY, 20, 14, 6, 6, 0), ("oil", HOUR, 9, 6, 3, 9, 0)],
    ),
    "stock_deficit_spells": (
        STOCK_TABLES,
        "*",
        [(*PLAYER, "SOLID", "cog", DAY, 2 * DAY, 2, -5, 3 * DAY)],
    ),
    "stock_at_research": (
        STOCK_TABLES,
        "research data_name research_tick stock_tick stock",
        [("a", "cog", DAY, DAY, -2), ("b", "cog", 3 * DAY - 60, 2 * DAY, -5)],
    ),
    "stock_trend": (
        STOCK_TABLES,
        "data_name points slope_per_hour last_stock hours_left",
        [("cog", 4, -0.3 / 24, 6, 480), ("oil", 2, -6, 3, 0.5)],
    ),
    "production_rates": (
        STOCK_TABLES,
        "data_name data_subtype prev_tick gain per_minute",
        [
            *(
                ("cog", "INPUT", day * DAY, n, n / 1440)
                for day, n in enumerate([2, 0, 12])
            ),
            *(
                ("cog", "OUTPUT", day * DAY, n, n / 1440)
                for day, n in enumerate([10, 3, 1])
            ),
            *(("oil", "INPUT", 0, 0, 0), ("oil", "INPUT", HOUR, -5, -5)),
            ("oil", "OUTPUT", 0, 6, 0.1),
        ],
    ),
    "hourly_production": (
        {"raw_data": [row for row in STOCK_TABLES["raw_data"] if row[6] == "INPUT"]},
        "data_name game_hour readings lowest highest closing gain",
        [
            *(("cog", 0, 1, 6, 6, 6, None), ("cog", 24, 1, 8, 8, 8, 2)),
            *(("cog", 48, 1, 8, 8, 8, 0), ("cog", 72, 1, 20, 20, 20, 12)),
            *(("oil", 0, 1, 9, 9, 9, None), ("oil", 1, 2, 4, 9, 4, -5)),
        ],
    ),
    "production_stalls": (
        STOCK_TABLES,
        "data_name start_tick end_tick readings amount next_tick",
        [("cog", DAY, 2 * DAY, 2, 8, 3 * DAY), ("oil", 0, HOUR, 2, 9, HOUR + 3600)],
    ),
    "production_rollup": (
        STOCK_TABLES,
        "data_type grain game_name force data_name counters total_input total_output",
        [
            (data_type, *group, 2, produced, consumed)
            for data_type, name, produced, consumed in [
                ("FLUID", "oil", 4, 6),
                ("SOLID", "cog", 20, 14),
            ]
            for group in [
                ("all", None, None, None),
                ("force", *PLAYER, None),
                ("game", "alpha", None, None),
                ("name", None, None, name),
            ]
        ],
    ),
    "force_scoreboard": (STOCK_TABLES, "*", [(*PLAYER, 0, 4 * DAY, 2, 20, 4, 0, 0, 2)]),
    "top_produced_items": (
        RATE_TABLES,
        "place data_name produced share",
        [
            (1, "g", 128, 0.5),
            *((rank, name, 16, 1 / 16) for rank, name in enumerate("XYab", 2)),
        ],
    ),
    "production_anomalies": (
        RATE_TABLES,
        "data_name ig_tick per_minute median_rate score",
        [("g", DAY + 4 * 3600, 100, 4.5, 0.6745 * 95.5 / 2)],
    ),
    "kills_by_evolution": (
        RATE_TABLES,
        "band intervals kills minutes kills_per_minute",
        [(-1, 1, 4, 1, 4), (3, 1, 6, 1, 6), (9, 1, -1, 1438, -1 / 1438)],
    ),
    "combat_bonus_totals": (
        RATE_TABLES,
        "ig_tick grants added total",
        [(0, 2, 1, 1), (DAY, 1, 2, 3)],
    ),
    "research_timeline": (
        TECH_TREE_TABLES,
        "force step_no research prev_research ticks_taken times_logged",
        [
            *(("player", 1, "a", None, None, 2), ("player", 2, "b", "a", 0, 1)),
            ("player", 3, "c", "b", DAY, 1),
            *(("rival", 1, "d", None, None, 1), ("rival", 2, "b", "d", 260, 1)),
        ],
    ),
    "research_time_percentiles": (
        TECH_TREE_TABLES,
        "research forces games adoption p10_tick median_tick p90_tick",
        [
            *(("a", 1, 1, 0.5, 120, 120, 120), ("b", 2, 1, 1, 140, 220, 300)),
            *(("c", 1, 1, 0.5, *[DAY + 120] * 3), ("d", 1, 1, 0.5, 60, 60, 60)),
        ],
    ),
    "available_researches": (
        TECH_TREE_TABLES,
        "*",
        [(*PLAYER, "d", 2, DAY + 120), (*RIVAL, "a", 0, None)],
    ),
    "research_order_violations": (
        TECH_TREE_TABLES,
        "*",
        [
            (*RIVAL, "b", "a", 320, None, "missing"),
            (*RIVAL, "d", "b", 60, 320, "later"),
            (*RIVAL, "d", "c", 60, None, "missing"),
        ],
    ),
    "earned_unlocks": (
        TECH_TREE_TABLES,
        "force target unlock_tick research",
        [
            ("player", "cog", 120, "a"),
            ("rival", "cog", 320, "b"),
            ("rival", "gas", 60, "d"),
        ],
    ),
    "unlock_to_production_lag": (
        TECH_TREE_TABLES,
        "*",
        [("FLUID", "gas", 1, 0, 0, None), ("SOLID", "cog", 2, 2, 1, 100)],
    ),
    "research_openings": (
        TECH_TREE_TABLES,
        "opening forces share best_tick",
        [
            *(("a", 1, 0.5, 120), ("a;b", 1, 0.5, 120), ("a;b;c", 1, 1, DAY + 120)),
            *(("d", 1, 0.5, 60), ("d;b", 1, 0.5, 320)),
        ],
    ),
    "remaining_research": (
        TECH_TREE_TABLES,
        "*",
        [
            *((*PLAYER, "d", 4, 1), (*PLAYER, "e", 1, 1)),
            *((*RIVAL, "a", 1, 1), (*RIVAL, "c", 2, 2), (*RIVAL, "e", 1, 1)),
        ],
    ),
    "gateway_researches": (
        TECH_TREE_TABLES,
        "research dependents gated_items gated_fluids",
        [
            ("a", 3, 1, 1),
            ("b", 1, 1, 1),
            ("c", 1, 0, 1),
            ("d", 0, 0, 1),
            ("e", 0, 0, 0),
        ],
    ),
    "tech_tree_variants": (
        IMPORT_TABLES,
        "*",
        [("7", 1, "7", 1), ("Beta", 1, "Beta", 2), ("alpha", 1, "Beta", 2)],
    ),
    "import_audit": (
        IMPORT_TABLES,
        "game_name import_no facts distinct_facts tick_advance lacks_tree loaded_twice is_latest",
        [
            *(
                ("7", 1, 1, 1, None, False, False, True),
                ("Beta", 1, 2, 1, None, False, True, True),
            ),
            ("alpha", 1, 2, 2, None, False, False, False),
            ("alpha", 2, 6, 3, 0, True, True, False),
            ("alpha", 3, 3, 3, 120, False, False, True),
        ],
    ),
    "import_diff": (
        IMPORT_TABLES,
        "value old_copies new_copies change",
        [(None, 2, 0, "removed"), ("", 0, 1, "added"), ("1", 2, 1, "recounted")]
        + [("12k", 2, 0, "removed")],
    ),
    "tech_tree_changes": (
        IMPORT_TABLES,
        "research date prev_date change",
        [("b", DATE, EARLIEST, "removed"), ("c", DATE, EARLIEST, "added")],
    ),
    "balance_key_audit": (
        IMPORT_TABLES,
        "date ig_tick inputs outputs balance_rows problem",
        [
            *(
                (EARLIEST, 60, 1, 0, 0, "input_only"),
                (EARLIER, 60, 4, 2, 8, "conflicting"),
            ),
            *((DATE, 60, 1, 0, 0, "input_only"), (DATE, 180, 0, 1, 0, "output_only")),
        ],
    ),
    "fact_quality_profile": (
        {"raw_data": [row for row in IMPORT_TABLES["raw_data"] if row[1] == "alpha"]},
        "data_subtype in_taxonomy facts null_values clean_numbers prefix_numbers non_numbers",
        [
            *(("INPUT", True, 6, 2, 4, 0, 0), ("OUTPUT", True, 3, 0, 0, 2, 1)),
            ("PREREQUISITE", True, 2, 0, 0, 0, 2),
        ],
    ),
    "dangling_prerequisites": (
        LINE_TABLES,
        "prerequisite needed_by first_research mentions",
        [("y", 1, "B", 1), ("z", 2, "B", 3)],
    ),
    "scalar_series": (
        LINE_TABLES,
        "force data_name ig_tick amount tokens dropped",
        [
            *(
                ("player", "ROCKETS", 60, 0.5, 1, 1),
                ("player", "ROCKETS", 300, 1, 1, 0),
            ),
            *(("player", "n", 60, 0, 1, 1), ("rival", "ROCKETS", 120, 3, 2, 1)),
            ("solo", "ROCKETS", 120, 1, 1, 1),
        ],
    ),
    "first_rocket_ranking": (
        LINE_TABLES,
        "*",
        [(*PLAYER, 300, 3, 2), (*RIVAL, 120, 1, 1), ("beta", "solo", 120, 1, 1)],
    ),
    "surviving_timeline": (
        {"log_lines": make_line_rows(LOG)},
        "line_pos rewind branch abandoned",
        [
            *((0, False, 0, False), (5_000_000, False, 0, True)),
            *((15_000_000, True, 1, False), (20_000_000, False, 1, False)),
        ],
    ),
    "surviving_facts": (
        LINE_TABLES,
        "force ig_tick data_name value",
        [("rival", 120, "ROCKETS", "3")],
    ),
    "stitch_game_history": (
        LINE_TABLES,
        "ig_tick data_name source",
        [
            *((0, "old", "stored"), (60, "old", "stored"), (120, "ROCKETS", "waiting")),
            *(
                (300, "ROCKETS", "waiting"),
                (300, "lost", "waiting"),
                (360, "old", "stored"),
            ),
            *[(420, "cut", "stored")] * 2,
        ],
    ),
    "validate_import_requests": (
        LINE_TABLES,
        "*",
        [
            *(
                (1, "ok", 3, 0, True),
                (2, "ok", 1, 0, True),
                (3, "missing_log", None, None, False),
            ),
            *(
                (4, "missing_argument", 3, None, False),
                (5, "missing_tech", 3, None, False),
            ),
            (6, "ok", 3, 3, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports concurrently, since jobs this small leave most cores idle."""
    jobs = discover_jobs()

    def run_report(name, data_dir):
        tables, columns, _ = CASES[name]
        report_df = jobs[name](spark.newSession(), write_tables(data_dir, **tables))
        return tuples(report_df, *columns.split())

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert [
        tuple(map(approx_if_float, row)) for row in results[name].result()
    ] == CASES[name][2]
