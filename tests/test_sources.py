"""Test text file readers, landing zones, stores and the shared scratch directory."""

import gzip
from types import SimpleNamespace

import pytest

from cogledger import session
from cogledger.sources import filesystem
from cogledger.sources import store as store_module
from cogledger.sources.scratch import ScratchTable
from cogledger.sources.store import KeyedTable, Store
from cogledger.sources.text import LandingZone, read_lines
from cogledger.sources.uploads import stage_uploads
from tests.support import DATE, configured, make_df, tuples

KEY_VALUE_SCHEMA = "key string, value bigint"


def read_file(spark, path):
    return read_lines(spark, path, "alpha", DATE).select("line_pos", "line")


def test_read_lines_preserves_order_across_splits(spark, tmp_path):
    lines = [f"é{i * 7919 % 1000}" * (i % 4) + "." for i in range(3000)]
    line_endings = ["\n", "\r\n", "\r"]
    content = (
        "".join(line + line_endings[i % 3] for i, line in enumerate(lines)) + "a:15"
    )
    (tmp_path / "big.log").write_bytes(content.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = tuples(read_file(spark, f"{tmp_path}/big.log"))
    assert actual == list(enumerate([*lines, "a:15"], start=1))


def test_read_lines_supports_gzip(spark, tmp_path):
    (tmp_path / "a.log.gz").write_bytes(gzip.compress(b"b\n\na\n"))
    assert tuples(read_file(spark, f"{tmp_path}/a.log.gz")) == [
        (1, "b"),
        (2, ""),
        (3, "a"),
    ]


def test_read_lines_rejects_files_spark_treats_as_hidden(spark, tmp_path):
    with pytest.raises(ValueError, match="does not read"):
        read_file(spark, f"{tmp_path}/_history.log")


def make_paths_df(spark, paths):
    return make_df(spark, [(path,) for path in paths], "path string")


def test_landing_zone_handles_special_names_and_reads_only_requested_files_under_root(
    spark, tmp_path
):
    landing_dir = tmp_path / "in box+[1]"
    contents = {
        "k=v/a b+%41 工.log": "x\ny",
        "_x.log": "u",
        ".game/h": "\ufeffv\r",
        "empty": "",
    }
    for name, content in {
        **contents,
        "unreadable.gz": "not compressed",
        "../secret": "s",
    }.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content.encode())
    (landing_dir / "z.gz").write_bytes(gzip.compress(b"packed\n\n"))
    landing_zone = LandingZone(spark, str(landing_dir), split_bytes=8)
    invalid_paths = [
        "absent",
        "k=v",
        "",
        None,
        "../secret",
        f"{tmp_path}/secret",
        "empty/x",
        "a\x00",
    ]
    files_df = landing_zone.files(
        make_paths_df(spark, [*contents, *contents, "z.gz", *invalid_paths])
    )
    assert tuples(files_df, "path") == [(name,) for name in sorted([*contents, "z.gz"])]
    assert tuples(landing_zone.lines(files_df), "path", "line_no", "line") == [
        (".game/h", 1, "v"),
        ("_x.log", 1, "u"),
        ("k=v/a b+%41 工.log", 1, "x"),
        ("k=v/a b+%41 工.log", 2, "y"),
        ("z.gz", 1, "packed"),
        ("z.gz", 2, ""),
    ]


def test_landing_zone_skips_unrequested_file_when_reading_thousands(spark, tmp_path):
    names = [f"{i}.log" for i in range(5200)]
    for name in [*names, "unreadable.gz"]:
        (tmp_path / name).write_text(name)
    landing_zone = LandingZone(spark, str(tmp_path))
    lines_df = landing_zone.lines(landing_zone.files(make_paths_df(spark, names)))
    assert tuples(lines_df, "path", "line") == sorted(zip(names, names))


def test_landing_zone_numbers_lines_across_split_boundaries(spark, tmp_path):
    lines = ["é" * (i % 9) + "." for i in range(600)]
    content = "".join(
        line + ["\n", "\r\n", "\r", "\r\n"][i % 4] for i, line in enumerate(lines)
    )
    (tmp_path / "big").write_bytes(content.encode() + b"\nlast")
    landing_zone = LandingZone(spark, str(tmp_path), split_bytes=7)
    actual = tuples(
        landing_zone.lines(landing_zone.files(make_paths_df(spark, ["big"]))),
        "line_no",
        "line",
    )
    assert actual == list(enumerate([*lines, "", "last"], start=1))


def test_stage_uploads_prevents_path_traversal_and_requires_new_directory(
    spark, tmp_path
):
    uploads_df = make_df(
        spark, [("../out", "a"), (f"{tmp_path}/x", "")], "path string, content string"
    )
    landing_zone = stage_uploads(uploads_df, f"{tmp_path}/in box")
    assert [entry.name for entry in tmp_path.iterdir()] == ["in box"]
    assert tuples(landing_zone.lines(landing_zone.files(uploads_df)), "line") == [
        ("a",)
    ]
    with pytest.raises(FileExistsError):
        stage_uploads(uploads_df, f"{tmp_path}/in box")


def test_transaction_is_atomic_across_tables(spark, tmp_path):
    store = Store(
        spark, str(tmp_path), {"one": KEY_VALUE_SCHEMA, "two": KEY_VALUE_SCHEMA}
    )
    df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    with pytest.raises(InterruptedError), store.transaction("a.b/c") as txn:
        txn.write(one=df)
        assert tuples(txn.table("one")) == [("a", 1)]
        assert store.table("one").isEmpty()
        raise InterruptedError
    assert store.table("one").isEmpty() and not store.has("a.b/c")

    store.commit("a.b/c", one=df, two=df)
    assert store.has("a.b/c")
    assert list(map(tuples, store.tables("one", "two"))) == [[("a", 1)]] * 2


def test_transaction_aborts_on_concurrent_write_conflict(spark, tmp_path):
    store = Store(spark, str(tmp_path), {"one": KEY_VALUE_SCHEMA})
    with pytest.raises(RuntimeError, match="another writer"), store.transaction(
        "late", keep=0
    ):
        store.commit(one=make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert tuples(store.table("one")) == [("a", 1)] and not store.has("late")


def test_exactly_one_concurrent_writer_claims_path(spark, tmp_path):
    def try_claim(content):
        return filesystem.claim(spark, f"{tmp_path}/1", content)

    succeeded = session.run_concurrently(spark, try_claim, "abcdefgh")
    assert sum(succeeded) == 1
    assert (
        filesystem.read_text(spark, f"{tmp_path}/1")
        == "abcdefgh"[succeeded.index(True)]
    )


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "COMMITS_PER_SNAPSHOT", 2)
    store = Store(spark, str(tmp_path), {"one": KEY_VALUE_SCHEMA})
    folders = []
    for i in range(7):
        store.commit(one=make_df(spark, [("a", i)], KEY_VALUE_SCHEMA))
        store.compact_if_due()
        folders.append(store.folders("one"))
    assert (
        list(map(len, folders)) == [1, 1, 2, 1, 2, 2, 3]
        and folders[3] == folders[6][:1]
    )
    reopened_store = Store(spark, str(tmp_path), {"one": KEY_VALUE_SCHEMA})
    assert tuples(reopened_store.table("one")) == [("a", i) for i in range(7)]


def test_scratch_table_deletes_only_its_own_directory(spark):
    with ScratchTable(spark.range(3), "numbers") as df:
        assert tuples(df) == [(0,), (1,), (2,)]
        table_dir = df.inputFiles()[0].rpartition("/")[0]
    assert not filesystem.exists(spark, table_dir)
    assert filesystem.exists(spark, session.ensure_shared_folder(spark))


def test_upserts_replace_all_rows_per_key_and_compact_into_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMMITS_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    batches = [
        [("a", 1), ("a", 2), ("b", 1), ("d", 0)],
        [("a", 3)],
        [("c", 1)],
        [("b", 5), ("b", 6)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_df(spark, rows, KEY_VALUE_SCHEMA), label=str(batch_id))
    assert tuples(table.rows()) == [("a", 3), ("b", 5), ("b", 6), ("c", 1), ("d", 0)]
    assert tuples(
        table.rows(among=make_df(spark, [("a", 0), ("a", 0)], KEY_VALUE_SCHEMA))
    ) == [("a", 3)]
    assert len(table.folders("rows")) == 2 and table.has("0")


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
