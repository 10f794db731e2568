"""Parquet table storage with atomic commits, so readers never see partial writes.

A write is staged under ``<root>/_staged``. It commits by claiming the next version in
``<root>/_commits``, which only one writer can do, and is then renamed to ``<table>/commit=<id>``.
Interrupted renames are completed by the next reader or writer. Files are never deleted.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cogledger.operators.sizing import lookup
from cogledger.session import run_concurrently, unless_set
from cogledger.sources import filesystem

# Number of commits that are compacted into one.
COMMITS_PER_SNAPSHOT = 24


class Commit(NamedTuple):
    """A completed write and its compaction level (``merges``). IDs sort chronologically."""

    id: str
    merges: int


class PendingCommit:
    """An uncommitted write that will replace the ``merged`` commits.

    Their ``carried`` files are moved into the new commit without being rewritten.
    """

    def __init__(self, store: "Store", number: int, merged: list[Commit]):
        self.store = store
        self.merged = merged
        self.retired = []
        self.carried = []
        compaction_level = max((commit.merges + 1 for commit in merged), default=0)
        self.commit = Commit(f"{number:010d}-{uuid.uuid4().hex[:12]}", compaction_level)
        self.folder = f"{store.root}/_staged/{self.commit.id}"

    def write(self, **tables: DataFrame) -> None:
        """Stage each DataFrame for the table named by its keyword."""
        store, staging_dir = self.store, self.folder
        with unless_set(store.spark, store.write_settings):
            run_concurrently(
                store.spark,
                lambda name: store._write(staging_dir, name, tables[name]),
                tables,
            )

    def emptied(self) -> list[str]:
        """Return the commit directories that carried files are moved out of."""
        return sorted({"/".join(path.split("/")[:2]) for path in self.carried})

    def table(self, table_name: str) -> DataFrame:
        """Return the rows staged for a table so far."""
        spark = self.store.spark
        table_dir = f"{self.folder}/table={table_name}"
        folders = [table_dir] if filesystem.exists(spark, table_dir) else []
        return _read_parquet_folders(
            spark, self.store.schemas[table_name], table_dir, folders
        ).drop("day")


class Store:
    """Fixed-schema tables under one root directory, with atomic multi-table commits."""

    # Whether newer rows supersede older ones, in which case compaction must include all commits.
    supersedes = False

    # Spark settings applied during writes, unless already set on the session.
    write_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self._version = 0

    def version(self) -> int:
        """Return the latest version, using exponential search to avoid listing the commit log."""
        latest_version, step = self._version, 1
        while step:
            found = filesystem.exists(self.spark, self._marker(latest_version + step))
            latest_version, step = (
                (latest_version + step, 2 * step)
                if found
                else (latest_version, step // 2)
            )
        self._version = latest_version
        return latest_version

    def live_commits(self) -> list[Commit]:
        """Return the commits visible to readers. Other commits' directories are safe to delete."""
        log_entry = self._record(self.version())
        filesystem.apply_pending_moves(
            self.spark, self.root, log_entry.get("moves", [])
        )
        return [Commit(*commit) for commit in log_entry.get("live", [])]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has committed, so that a retry can be skipped."""
        attempts = filesystem.list_folder(self.spark, self._attempts(label))
        return any(
            self._record(int(number)).get("label") == label for number in attempts
        )

    def folders(
        self, table_name: str, commits: list[Commit] | None = None
    ) -> list[str]:
        """Return a table's existing directories for the given commits (default: live commits)."""
        commits = self.live_commits() if commits is None else commits
        commit_dirs = (
            f"{self.root}/{table_name}/commit={commit.id}" for commit in commits
        )
        return [
            commit_dir
            for commit_dir in commit_dirs
            if filesystem.exists(self.spark, commit_dir)
        ]

    def written(
        self, table_name: str, commits: list[Commit] | None = None
    ) -> DataFrame:
        """Read all rows in the given commits, even superseded ones, with their ``commit`` ID."""
        schema = f"{self.schemas[table_name]}, {self._partitions(table_name)}"
        return _read_parquet_folders(
            self.spark,
            schema,
            f"{self.root}/{table_name}",
            self.folders(table_name, commits),
        )

    def table(self, table_name: str) -> DataFrame:
        """Return the current snapshot of a table."""
        return self.tables(table_name)[0]

    def tables(self, *names: str) -> list[DataFrame]:
        """Return a consistent snapshot of several tables, unaffected by concurrent appends."""
        commits = self.live_commits()
        return [self._current(name, commits).drop("commit", "day") for name in names]

    @contextmanager
    def transaction(
        self, label: str = "", keep: int | None = None
    ) -> Iterator[PendingCommit]:
        """Yield a pending commit that becomes visible if the block exits without an error.

        If ``keep`` is given, the commit replaces all but the oldest ``keep`` live commits.
        """
        next_version = self.version() + 1
        live_commits = self.live_commits()
        txn = PendingCommit(
            self, next_version, live_commits[len(live_commits[:keep]) :]
        )
        yield txn
        self._complete(txn)
        commit_id = txn.commit.id
        staged_entries = filesystem.list_folder(self.spark, txn.folder)
        moves = [(path, f"_retired/{commit_id}/{path}") for path in txn.retired]
        for table_name in (
            name for name in self.schemas if f"table={name}" in staged_entries
        ):
            moves.append(
                (
                    f"_staged/{commit_id}/table={table_name}",
                    f"{table_name}/commit={commit_id}",
                )
            )
        for path in txn.carried:
            table_name, _, relative_path = path.split("/", 2)
            moves.append((path, f"{table_name}/commit={commit_id}/{relative_path}"))
        moves += [
            (path, f"_retired/{commit_id}/_emptied/{path}") for path in txn.emptied()
        ]
        log_entry = {
            "label": label,
            "live": [*live_commits[:keep], txn.commit],
            "moves": moves,
        }
        if label:
            filesystem.make_folders(
                self.spark, f"{self._attempts(label)}/{next_version}"
            )
        if not filesystem.claim(
            self.spark, self._marker(next_version), json.dumps(log_entry)
        ):
            raise RuntimeError(
                f"another writer changed {self.root}; nothing was committed"
            )
        filesystem.apply_pending_moves(self.spark, self.root, moves)

    def commit(self, label: str = "", **tables: DataFrame) -> None:
        """Atomically write each DataFrame to the table named by its keyword."""
        with self.transaction(label) as txn:
            txn.write(**tables)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest ``keep`` commits into one."""
        with self.transaction(keep=keep) as txn:
            txn.write(
                **{name: self._current(name, txn.merged) for name in self.schemas}
            )

    def compact_if_due(self) -> None:
        """Compact when there are too many live commits.

        Append-only stores use tiered compaction to limit write amplification.
        """
        while len(live_commits := self.live_commits()) >= COMMITS_PER_SNAPSHOT:
            keep = 0 if self.supersedes else len(live_commits) - COMMITS_PER_SNAPSHOT
            if (
                not self.supersedes
                and live_commits[keep].merges > live_commits[-1].merges
            ):
                break
            self.compact(keep)

    def _current(self, table_name: str, commits: list[Commit]) -> DataFrame:
        """Return a table's current rows. Subclasses override this to drop superseded rows."""
        return self.written(table_name, commits)

    def _partitions(self, table_name: str) -> str:
        return "commit string"

    def _write(self, staging_dir: str, table_name: str, rows: DataFrame) -> None:
        rows = rows.to(StructType.fromDDL(self.schemas[table_name]))
        rows.write.parquet(f"{staging_dir}/table={table_name}", mode="append")

    def _complete(self, txn: PendingCommit) -> None:
        """Pre-commit hook for subclasses to add store-managed data to the transaction."""

    def _record(self, number: int) -> dict:
        return json.loads(
            filesystem.read_text(self.spark, self._marker(number)) or "{}"
        )

    def _marker(self, number: int) -> str:
        return f"{self.root}/_commits/{number:010d}"

    def _attempts(self, label: str) -> str:
        return f"{self.root}/_labels/label={quote(label, safe='')}"


class KeyedTable(Store):
    """A merge-on-read table with upserts by key. An upsert writes only the changed rows."""

    supersedes = True

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str]):
        super().__init__(spark, root, {"rows": schema})
        self.key = list(key)

    def rows(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to the keys in ``among``."""
        return self._current("rows", self.live_commits(), among).drop("commit")

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert rows, replacing all existing rows with the same keys."""
        self.compact_if_due()
        self.commit(label, rows=rows)

    def _current(
        self, table_name: str, commits: list[Commit], among: DataFrame | None = None
    ) -> DataFrame:
        rows = self.written(table_name, commits)
        columns = rows.columns
        if among is not None and commits:
            keys = among.select(*self.key).distinct()
            rows = lookup(rows, keys, self.key, "left_semi", spread_by=columns)
        if len(commits) > 1:
            latest_commit_window = Window.partitionBy(*self.key).orderBy(
                F.desc("commit")
            )
            rows = rows.withColumn("age", F.rank().over(latest_commit_window)).filter(
                "age = 1"
            )
        return rows.select(*columns)


def save(rows: DataFrame, output_dir: str) -> DataFrame:
    """Write rows as Parquet and read them back. The directory must not already exist."""
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.literal(output_dir)
    )


def _read_parquet_folders(
    spark: SparkSession, schema: str, base: str, folders: list[str]
) -> DataFrame:
    if not folders:
        return spark.tvf.inline(F.array().cast(f"array<struct<{schema}>>")).limit(0)
    reader = spark.read.schema(schema).option("basePath", base)
    return reader.parquet(*map(filesystem.literal, folders))
