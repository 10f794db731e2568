"""Test streaming jobs with late, duplicate and interrupted delivery of synthetic messages."""

import os
import time
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cogledger.sources import filesystem
from cogledger.sources import store as store_module
from cogledger.sources.tables import SCHEMAS
from cogledger.sources.text import LandingZone
from cogledger.streaming import live
from cogledger.streaming.feeds import read_feed, backfill
from cogledger.streaming.imports import LatestImports, LoaderService
from tests.support import DATE, make_arrow_table, fact, facts, tuples


def make_message(message_id, tokens, game_second=1, minute=0):
    sent_at = DATE + timedelta(minutes=minute)
    return (
        message_id,
        "alpha",
        sent_at,
        sent_at,
        f"0:0:{game_second}.0: ;x;player;{tokens}",
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a feed, runs a job on them and returns its result."""
    feed_dir, file_ids = tmp_path / "feed", count()
    feed_dir.mkdir()

    def write_and_process(job, *rows, table="live_lines", days_old=0):
        if rows:
            path = feed_dir / f"{next(file_ids)}.parquet"
            pq.write_table(make_arrow_table(rows, SCHEMAS[table]), path)
            os.utime(path, (time.time() - days_old * 86_400,) * 2)
        job.start(read_feed(spark, str(feed_dir), SCHEMAS[table])).awaitTermination()
        return job.result()

    return write_and_process


def test_balances_join_across_batches_and_deduplicate_messages(spark, root, deliver):
    job = live.LiveBalances(spark, root)
    input_message = make_message(1, "SOLID;INPUT;cog:9")
    assert deliver(job, input_message).isEmpty()
    pairs_df = deliver(
        job, input_message, make_message(2, "SOLID;OUTPUT;cog:2;cog:3", minute=100_000)
    )
    assert tuples(pairs_df, "input_message_id", "output_message_id", "stock") == [
        (1, 2, 6),
        (1, 2, 7),
    ]


def test_balance_pairs_are_stored_once_regardless_of_arrival_order(
    spark, root, deliver
):
    job = live.LiveBalances(spark, root)
    for message_id in (1, 2):
        pairs_df = deliver(
            job, make_message(message_id, "SOLID;INPUT;cog:9;OUTPUT;cog:2")
        )
    actual = tuples(pairs_df, "input_message_id", "output_message_id")
    assert actual == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_backlog_of_old_files_is_ingested_once_and_compacted(
    spark, root, deliver, monkeypatch
):
    monkeypatch.setattr(store_module, "COMMITS_PER_SNAPSHOT", 2)
    job = live.LiveFacts(spark, root)
    for message_id, days_old in enumerate([0, 30, 6]):
        stored_df = deliver(
            job, make_message(message_id, "SOLID;INPUT;cog:9"), days_old=days_old
        )
    assert tuples(stored_df, "message_id") == [(0,), (1,), (2,)]
    assert len(job.store.folders("facts")) == 2


def test_backfill_distributes_duplicate_rows_across_batches(spark, root):
    job = LatestImports(spark, root)
    assert (
        backfill(job, facts(spark, [fact("SOLID/INPUT", "cog", "1")] * 40), 2).count()
        == 40
    )
    assert job.store.version() == 2


def test_batch_failing_before_commit_is_stored_exactly_once(
    spark, root, deliver, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    job = live.LiveFacts(spark, root)
    message = make_message(1, "stray;SOLID;INPUT;cog:9")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "claim", fail)
        deliver(job, message)
    assert job.result().isEmpty()
    assert tuples(deliver(job, message), "message_id", "field_no", "value") == [
        (1, 6, "9")
    ]
    assert tuples(job.store.table("rejections"), "token", "reason") == [
        ("stray", "no_type")
    ]


def test_batch_failing_after_commit_is_counted_exactly_once(
    spark, root, deliver, monkeypatch
):
    original_claim = filesystem.claim

    def claim_and_fail(*args):
        original_claim(*args)
        raise InterruptedError

    job = live.PlaySessions(spark, root)
    first_message = make_message(1, "")
    last_message = make_message(2, "", 5, minute=60)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "claim", claim_and_fail)
        deliver(job, first_message, last_message)
    assert tuples(deliver(job), "messages", "last_tick") == [(1, 60), (1, 300)]

    merged_sessions_df = deliver(job, first_message, make_message(3, "", 2, minute=30))
    assert tuples(merged_sessions_df) == [
        ("alpha", DATE, DATE + timedelta(hours=1), 3, 60, 300)
    ]


def test_late_message_updates_its_hourly_window(spark, root, deliver):
    job = live.FeedHealth(spark, root)
    first_message = make_message(1, "")
    deliver(job, first_message, make_message(2, "", minute=5000))
    hourly_df = deliver(
        job, first_message, (3, "alpha", DATE, DATE + timedelta(days=9), None)
    )
    assert tuples(hourly_df)[0] == ("alpha", DATE, 2, 1, 0, 1, 60)


def test_late_readings_trigger_alert_and_write_only_changed_counters(
    spark, root, deliver
):
    job = live.StallAlerts(spark, root)
    deliver(
        job,
        make_message(1, "SOLID;INPUT;a:1;b:1", 2),
        make_message(2, "SOLID;INPUT;a:7;b:2", 4),
    )
    counters_df = deliver(
        job,
        make_message(3, "SOLID;INPUT;a:7", 3),
        make_message(4, "SOLID;INPUT;b:2", 1),
    )
    alerts = tuples(counters_df, "data_name", "prev_tick", "stalled")
    assert alerts == [("a", 180, True), ("b", 120, False)]
    assert job.store.written("rows").count() == 3


def test_out_of_order_completion_updates_unlock_tick(spark, root, deliver):
    tech_tree_df = facts(spark, [fact("UNLOCKED/FLUID", "oil", "gas")] * 2)
    job = live.ResearchUnlocks(spark, root, tech_tree_df)
    deliver(job, make_message(1, "RESEARCHED;oil;other", 9))
    unlocks_df = deliver(job, make_message(2, "RESEARCH;COMPLETED;oil", 2))
    assert tuples(unlocks_df) == [("alpha", "player", "oil", "FLUID", "gas", 120)]


def test_duplicate_facts_across_batches_are_preserved(spark, root, deliver):
    job = LatestImports(spark, root)
    row = fact("SOLID/INPUT", "cog", None)
    deliver(job, row, table="raw_data")
    assert tuples(deliver(job, row, table="raw_data")) == [row, row]


def test_loader_service_discovers_late_arriving_files(spark, root, deliver, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.log").write_text("0:0:1.0: ;x;f;SOLID;INPUT;a:1\njunk")
    job = LoaderService(spark, root, LandingZone(spark, f"{tmp_path}/inbox"))
    deliver(job, (1, DATE, "alpha", "a.log", "a.txt"), table="import_requests")
    (tmp_path / "inbox" / "a.txt").write_text("x:r;unlocked-items;b;c")
    ledger_df = deliver(
        job, (2, DATE, "alpha", "a.log", "a.txt"), table="import_requests"
    )
    assert tuples(ledger_df) == [(1, "missing_tech", 0, 0, 0), (2, "loaded", 1, 2, 1)]
    assert job.store.facts().count() == 3
