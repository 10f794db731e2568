"""Tests for load guarantees: retries, failure recovery and handling of existing rows.

All input lines, including the malformed ones, are synthetic.
"""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cogledger.loading import imports
from cogledger.loading.current import CounterTable, LatestImportTable
from cogledger.loading.exports import describe_exports, export_games, read_game
from cogledger.model import FACT_COLUMNS
from cogledger.operators import catalog
from cogledger.plans.inputs import read_stored_facts, read_pending_lines
from cogledger.plans.statements import load_statement
from cogledger.sources import filesystem
from cogledger.sources import store as store_module
from cogledger.sources.fact_store import FactStore
from tests.support import DATE, assert_same_table, fact, facts, lines, run_sql, tuples


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def fail(*_):
    raise InterruptedError


def test_repeated_append_duplicates_rows_without_modifying_existing_files(
    spark, tmp_path
):
    store = FactStore(spark, str(tmp_path))
    input_dfs = lines(spark, ["0:0:1.0: ;x;f;SOLID;INPUT;a:1", "junk"]), lines(
        spark, []
    )
    imports.append_imports(store, *input_dfs)
    mtimes_before = get_file_mtimes(tmp_path)
    imports.append_imports(store, *input_dfs)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert tuples(imports.summarise_imports(store)) == [("alpha", DATE, 2, 0, 2, 0, 60)]


def test_long_line_is_not_stored_with_each_rejected_token(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    log_df = lines(spark, ["0:0:1.0: ;x;f" + ";stray" * 200_000])
    imports.append_imports(store, log_df, lines(spark, []))
    counts_df = (
        store.table("rejections").groupBy("line_pos", "line", "token", "reason").count()
    )
    assert tuples(counts_df) == [(1, None, "stray", "no_type", 200_000)]


def test_compaction_rewrites_only_mergeable_files(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    next_day = DATE + timedelta(1)
    rows = [
        fact("SOLID/INPUT", "a", "1", date=next_day),
        *[fact("SOLID/INPUT", "b", None)] * 2,
    ]
    store.commit(facts=facts(spark, rows[:2]))
    store.commit(facts=facts(spark, rows[2:]))
    (unmerged_file,) = (tmp_path / "facts").glob(f"*/day={next_day.date()}/*.parquet")
    store.compact()
    (compacted_dir,) = (tmp_path / "facts").iterdir()
    file_names = [file.name for file in compacted_dir.glob("*/*.parquet")]
    assert len(file_names) == 2 and unmerged_file.name in file_names
    parquet_df = spark.read.parquet(f"{tmp_path}/facts")
    assert (
        tuples(parquet_df, *FACT_COLUMNS)
        == tuples(store.facts())
        == tuples(facts(spark, rows))
    )
    assert tuples(store.latest()) == rows[:1]


def test_interrupted_load_resumes_with_exactly_once_semantics(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = FactStore(spark, str(tmp_path))
    pending_dfs = read_pending_lines(spark, odd_dir)
    expected = run_sql(load_statement("resume_import"), odd_dir)
    initial_count = imports.load_pending(
        store, *pending_dfs, instalments=3, stop_after=1
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "claim", fail)
        imports.load_pending(store, *pending_dfs)

    committed_imports = tuples(imports.summarise_imports(store))
    assert 0 < initial_count == len(committed_imports) < expected.num_rows
    assert set(committed_imports) <= set(zip(*expected.to_pydict().values()))

    assert (
        initial_count + imports.load_pending(store, *pending_dfs) == expected.num_rows
    )
    mtimes_after_load = get_file_mtimes(tmp_path)
    assert imports.load_pending(store, *pending_dfs) == 0
    assert get_file_mtimes(tmp_path) == mtimes_after_load
    assert_same_table(imports.summarise_imports(store).toArrow(), expected)


def test_reader_completes_commit_interrupted_during_renames(
    spark, tmp_path, monkeypatch
):
    log_df = lines(spark, ["0:0:1.0: ;x;f;SOLID;INPUT;a:2"])
    FactStore(spark, str(tmp_path)).commit(
        facts=facts(spark, [fact("SOLID/INPUT", "a", "1")])
    )
    original_move = filesystem.move
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", lambda *args: fail(original_move(*args)))
        imports.replace_imports(
            FactStore(spark, str(tmp_path)), log_df, lines(spark, [])
        )
    assert tuples(FactStore(spark, str(tmp_path)).latest(), "value") == [("2",)]


def test_store_views_reflect_new_loads_and_prune_old_partitions(spark, tmp_path):
    def load(day_offset, produced):
        line = f"0:0:1.0: ;x;f;SOLID;INPUT;a:{produced};OUTPUT;a:1"
        log_df = lines(spark, [line], date=DATE + timedelta(day_offset))
        imports.append_imports(
            FactStore(spark, str(tmp_path)), log_df, lines(spark, [])
        )

    reader_session = spark.newSession()
    catalog.register_store_views(FactStore(reader_session, str(tmp_path)))
    assert reader_session.table("forces").isEmpty()
    load(0, produced=5)
    assert tuples(reader_session.table("last_update")) == [(DATE, "alpha")]
    load(3, produced=8)
    load(1, produced=6)
    assert tuples(reader_session.table("last_update")) == [
        (DATE + timedelta(3), "alpha")
    ]
    assert tuples(reader_session.table("SOLID"), "stock") == [(4,), (5,), (7,)]

    (old_file,) = (tmp_path / "facts").glob(
        f"*/day={DATE.date() + timedelta(1)}/*.parquet"
    )
    old_file.write_text("Made-up damage: opening this file would fail.")
    for latest_df in (
        reader_session.table("last_data"),
        FactStore(spark, str(tmp_path)).latest(),
    ):
        assert tuples(latest_df, "value") == [("1",), ("8",)]


def test_counter_upsert_applies_only_strictly_newer_facts(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path))
    table.merge(facts(spark, [fact("SOLID/INPUT", name, "5", 120) for name in "abcde"]))
    updates = [
        fact("SOLID/INPUT", "a", "5", 120),
        fact("SOLID/INPUT", "b", "6", 120),
        fact("SOLID/INPUT", "c", "1", 60, date=DATE + timedelta(1)),
        fact("SOLID/INPUT", "d", "9", 180, date=DATE - timedelta(1)),
        fact("SOLID/INPUT", "e", None, 180),
        fact("SOLID/INPUT", "f", "x"),
    ]
    expected_amounts = [5, 6, 1, 5, 5, 0]
    for expected_actions in (
        ["kept", "updated", "updated", "kept", "kept", "inserted"],
        ["kept"] * 6,
    ):
        table.merge(facts(spark, updates))
        actual = tuples(table.counters(), "data_name", "amount", "action")
        assert actual == list(zip("abcdef", expected_amounts, expected_actions))


def test_latest_import_is_appended_or_replaced_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMMITS_PER_SNAPSHOT", 2)
    table = LatestImportTable(spark, str(tmp_path))
    table.refresh(facts(spark, [fact("SOLID/INPUT", "z", None, game="other")]))
    for days, name, expected in [
        (1, "a", "az"),
        (1, "a", "aaz"),
        (0, "b", "aaz"),
        (2, "c", "cz"),
    ]:
        table.refresh(
            facts(spark, [fact("SOLID/INPUT", name, "1", date=DATE + timedelta(days))])
        )
        assert tuples(table.facts(), "data_name") == [(letter,) for letter in expected]
    assert len(table.folders("facts")) == 2


def test_game_exports_are_independently_readable_and_match_source_table(
    spark, odd_dir, tmp_path
):
    export_games(read_stored_facts(spark, odd_dir), f"{tmp_path}/games")
    export_summary = describe_exports(spark, f"{tmp_path}/games").toArrow()
    expected = run_sql(load_statement("game_contents"), odd_dir)
    assert_same_table(export_summary.drop_columns("location"), expected)

    game_tables = []
    for row in export_summary.to_pylist():
        assert Path(row["location"]).resolve().parent == tmp_path.resolve() / "games"
        game_tables.append(pq.read_table(row["location"], partitioning=None))
        assert set(game_tables[-1]["game_name"].to_pylist()) == {row["game_name"]}
    assert_same_table(pa.concat_tables(game_tables), run_sql("FROM raw_data", odd_dir))

    empty_name_facts = run_sql("FROM raw_data WHERE game_name = ''", odd_dir)
    assert_same_table(
        read_game(spark, f"{tmp_path}/games", "").toArrow(), empty_name_facts
    )
