"""Tests for the CLI, including an end-to-end check of one game against hand-computed views.

All input files and messages are synthetic.
"""

import pyarrow.parquet as pq
import pytest

from cogledger.cli import main
from cogledger.operators import catalog
from cogledger.plans.registry import discover_jobs
from cogledger.plans.statements import load_statement
from cogledger.sources.fact_store import FactStore
from cogledger.sources.tables import SCHEMAS
from cogledger.streaming.live import ResearchUnlocks
from tests.support import DATE, make_arrow_table, tuples

LOG = """\
00:01:05.30: ;stats;player;SOLID;INPUT;iron:100;copper:40;OUTPUT;iron:30;
00:01:05.45: ;stats;player;FLUID;INPUT;water:12.5;OUTPUT;water:2.25;
00:02:00.00: ;stats;enemy;KILLS;INPUT;wall:3;OUTPUT;wall:5;EVOLUTION;0.25;
00:02:00.00: ;stats;player;ROCKETS;2;BUILD;INPUT;belt:8;OUTPUT;belt:1;
01:00:00.00: ;tech;player;RESEARCHED;automation;UNLOCKED;RECIPE;gear;GIVEN_ITEM;armor:1;
01:00:01.00: ;tech;player;UNLOCKED;TURRET_ATTACK;gun:0.1;GUN_SPEED;bullet:0.2;OTHERS;slots:5;
01:02:03.59: ;event;neutral;
"""
TECH_FILE_TEXT = """\
research-name:oil;unlocked-items;pump;unlocked-fluids;gas;prerequisites-researches;steel;
research-name:steel;
"""
EXPECTED_LISTINGS = {
    "completed_researches": ("player", 216_000, "1:0:0", "RESEARCH", "automation"),
    "researches_prerequisites": ("neutral", 223_380, "1:2:3", "oil", "steel"),
    "unlocked_items": ("neutral", 223_380, "1:2:3", "oil", "pump"),
    "unlocked_fluids": ("neutral", 223_380, "1:2:3", "oil", "gas"),
    "unlocked_recipes": ("player", 216_000, "1:0:0", "UNLOCKED", "gear"),
    "unlocked_gifts": ("player", 216_000, "1:0:0", "armor", "1"),
    "unlocked_turret_attack": ("player", 216_060, "1:0:1", "gun", "0.1"),
    "unlocked_gun_speed": ("player", 216_060, "1:0:1", "bullet", "0.2"),
    "unlocked_others": ("player", 216_060, "1:0:1", "slots", "5"),
}
EXPECTED_BALANCES = {
    "SOLID": ("iron", "100", "30", 70),
    "FLUID": ("water", "12.5", "2.25", 10.25),
    "KILLS": ("wall", "3", "5", -2),
    "BUILD": ("belt", "8", "1", 7),
}


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    game_dir = tmp_path_factory.mktemp("game")
    (game_dir / "history [1].log").write_text(LOG, newline="\r\n")
    (game_dir / "tech.txt").write_text(TECH_FILE_TEXT)
    input_paths = [f"{game_dir}/history [1].log", f"{game_dir}/tech.txt"]
    main(["import", *input_paths, "007", "--store", f"{game_dir}/my {{store}}"], spark)
    return f"{game_dir}/my {{store}}"


def test_import_populates_all_views(spark, store_dir):
    for _ in range(2):
        catalog.register_views(FactStore(spark, store_dir).facts())
    assert spark.table("raw_data").count() == spark.table("last_data").count() == 19
    assert spark.table("unlocked_all").count() == 7
    assert spark.table("last_update").first().date.microsecond == 0
    assert tuples(spark.table("forces"), "force", "ig_tick") == [
        ("enemy", 7200),
        ("neutral", 223_380),
        ("player", 3900),
    ]
    for view, row in EXPECTED_LISTINGS.items():
        assert tuples(spark.table(view)) == [("007", *row)]
    assert tuples(spark.table("stat_views")) == [
        (name,) for name in sorted(EXPECTED_BALANCES)
    ]
    for view, row in EXPECTED_BALANCES.items():
        assert tuples(
            spark.sql(f"SELECT data_name, input, output, stock FROM {view}")
        ) == [row]


def test_sql_command_can_query_rejections(spark, store_dir, tmp_path):
    query = "SELECT source, line_pos, token, reason FROM rejections"
    main(["sql", query, "--store", store_dir, "--output", f"{tmp_path}/out"], spark)
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"source": "log", "line_pos": 4, "token": "2", "reason": "no_subtype"}
    ]


def test_import_writes_nothing_when_an_input_file_is_missing(spark, tmp_path, capsys):
    (tmp_path / "log").write_text(LOG)
    with pytest.raises(SystemExit):
        main(
            [
                "import",
                f"{tmp_path}/log",
                str(tmp_path),
                "g",
                "--store",
                f"{tmp_path}/s",
            ],
            spark,
        )
    assert "no such file" in capsys.readouterr().err
    assert not (tmp_path / "s").exists()


def test_lists_and_runs_jobs(spark, odd_dir, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["run", "last_update", "--data", odd_dir], spark)
    assert "007" in capsys.readouterr().out


def test_stream_command_emits_unlocks_from_stored_tech_tree(spark, store_dir, tmp_path):
    message = (1, "007", None, DATE, "0:0:2.0: ;x;player;RESEARCHED;oil")
    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table([message], SCHEMAS["live_lines"]),
        tmp_path / "feed" / "1.parquet",
    )
    path_args = [
        "--feed",
        f"{tmp_path}/feed",
        "--store",
        f"{tmp_path}/out",
        "--trees",
        store_dir,
    ]
    main(["stream", "unlocks", *path_args], spark)
    job = ResearchUnlocks(spark, f"{tmp_path}/out", FactStore(spark, store_dir).facts())
    assert tuples(job.result(), "target", "ig_tick") == [("gas", 120), ("pump", 120)]
