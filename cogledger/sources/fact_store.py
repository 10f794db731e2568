"""Persistent storage for all games' facts, rejected records and load metadata."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cogledger.model import FACT_COLUMNS, FACT_SCHEMA, IMPORT_KEY
from cogledger.operators import overview
from cogledger.operators.sizing import lookup, checkpoint_with_size
from cogledger.sources import filesystem
from cogledger.sources.store import PendingCommit, Store

_IMPORT_SCHEMA = "game_name string, date timestamp_ntz"
_REJECTION_FIELDS = "line_pos bigint, line string, token string, reason string"

_SCHEMAS = {
    # The lineage columns source and request_id are null when unknown.
    "facts": f"{FACT_SCHEMA}, source string, request_id bigint",
    "rejections": f"{_IMPORT_SCHEMA}, source string, {_REJECTION_FIELDS}, request_id bigint",
    # All loaded imports, including those that produced no facts.
    "imports": _IMPORT_SCHEMA,
    "requests": (
        "request_id bigint, status string, log_facts bigint, tech_facts bigint, rejections bigint"
    ),
    # Imports that have facts. Maintained automatically by the store.
    "dates": _IMPORT_SCHEMA,
}
_DAY_PARTITIONED_TABLES = ("facts", "rejections")

# Relative to their shuffle size, facts take 10x the space when sorted and a fifth as Parquet.
_TASK_BYTES = 32 * 2**20
_SMALL_FILE_BYTES = _TASK_BYTES // 8


class FactStore(Store):
    """The fact table and its related tables. An empty or missing directory is an empty store.

    Any tool can read ``<root>/facts`` as plain Parquet, since replaced or compacted files are moved
    to ``<root>/_retired``. Facts are partitioned by commit and import ``day``, and sorted by type
    and game. Game names are free text and too high-cardinality to use as a partition column.

    Writing ``outcomes`` populates both ``facts`` and ``rejections`` in a single pass: rows with a
    non-null ``reason`` are routed to ``rejections``.
    """

    write_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES)
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _SCHEMAS)

    def facts(self) -> DataFrame:
        """Return the fact table with the columns that views and reports expect."""
        return self.table("facts").select(*FACT_COLUMNS)

    def latest(self) -> DataFrame:
        """Return the facts of each game's latest import, pruning all other day partitions."""
        commits = self.live_commits()
        latest_imports = checkpoint_with_size(
            overview.last_update(self.written("dates", commits))
        )
        days = [
            day
            for (day,) in latest_imports.rows.select(F.to_date("date"))
            .distinct()
            .collect()
        ]
        pruned_facts = self.written("facts", commits).filter(F.col("day").isin(days))
        return overview.filter_by_imports(pruned_facts, latest_imports)

    def open_folder(self, table_name: str) -> str:
        """Return a table's directory for direct reads, adding a schema-only file if it is empty."""
        table_dir = f"{self.root}/{table_name}"
        listings = (
            filesystem.list_folder(self.spark, commit_dir)
            for commit_dir in self.folders(table_name)
        )
        if all(
            entry.startswith(("_", ".")) for entries in listings for entry in entries
        ):
            day_partition = (
                "/day=1970-01-01" if table_name in _DAY_PARTITIONED_TABLES else ""
            )
            self.table(table_name).write.mode("ignore").parquet(
                f"{table_dir}/commit=none{day_partition}"
            )
        return table_dir

    def displace(self, txn: PendingCommit, table_name: str, imports: DataFrame) -> None:
        """Delete imports from a table within a transaction, rewriting only the affected files."""
        imports = checkpoint_with_size(imports.select(*IMPORT_KEY).distinct())
        stored_rows = self.written(table_name)
        if not stored_rows.inputFiles():
            return
        path_col = F.substring_index(F.input_file_name(), "/", -3).alias("path")
        import_files = stored_rows.select(*IMPORT_KEY, path_col).distinct()
        import_files = lookup(
            import_files, imports, IMPORT_KEY, "left_semi", spread_by=["path"]
        )
        affected_files = [
            f"{table_name}/{path}"
            for (path,) in import_files.select("path").distinct().collect()
        ]
        if affected_files:
            rows = self._rows_in(table_name, affected_files)
            retained_rows = lookup(
                rows, imports, IMPORT_KEY, "left_anti", spread_by=rows.columns
            )
            txn.write(**{table_name: retained_rows})
            txn.retired += affected_files

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest ``keep`` commits into one, merging each day's small files."""
        with self.transaction(keep=keep) as txn:
            tables = {name: self._current(name, txn.merged) for name in self.schemas}
            small_file_rows = {
                name: self._small_files(txn, name, tables[name])
                for name in _DAY_PARTITIONED_TABLES
            }
            txn.write(**tables | small_file_rows)

    def _small_files(
        self, txn: PendingCommit, table_name: str, stored_rows: DataFrame
    ) -> DataFrame:
        """Return the rows of the small files to merge, and record the file moves on ``txn``.

        Large files, and any small file that is the only one for its day, are carried over as is.
        """
        files = sorted(
            "/".join([table_name, *uri.split("/")[-3:]])
            for uri in stored_rows.inputFiles()
        )
        small_files_by_day = defaultdict(list)
        for file in files:
            if (
                filesystem.get_file_size(self.spark, f"{self.root}/{file}")
                < _SMALL_FILE_BYTES
            ):
                small_files_by_day[file.split("/")[2]].append(file)
        files_to_merge = [
            file
            for day_files in small_files_by_day.values()
            if len(day_files) > 1
            for file in day_files
        ]
        txn.carried += sorted(set(files) - set(files_to_merge))
        emptied_dirs = tuple(txn.emptied())
        txn.retired += [
            file for file in files_to_merge if file.startswith(emptied_dirs)
        ]
        return (
            self._rows_in(table_name, files_to_merge)
            if files_to_merge
            else stored_rows.limit(0)
        )

    def _rows_in(self, table_name: str, files: list[str]) -> DataFrame:
        paths = (filesystem.literal(f"{self.root}/{file}") for file in files)
        return self.spark.read.schema(self.schemas[table_name]).parquet(*paths)

    def _partitions(self, table_name: str) -> str:
        return (
            "commit string, day date"
            if table_name in _DAY_PARTITIONED_TABLES
            else "commit string"
        )

    def _write(self, staging_dir: str, table_name: str, rows: DataFrame) -> None:
        if table_name == "outcomes":
            rows = rows.to(
                StructType.fromDDL(f"{self.schemas['facts']}, {_REJECTION_FIELDS}")
            )
            target_table = F.when(F.isnull("reason"), "facts").otherwise("rejections")
            _write_partitioned_by_day(
                rows.withColumn("table", target_table), staging_dir, "table"
            )
        elif table_name in _DAY_PARTITIONED_TABLES:
            rows = rows.to(StructType.fromDDL(self.schemas[table_name]))
            _write_partitioned_by_day(rows, f"{staging_dir}/table={table_name}")
        elif table_name != "dates":
            super()._write(staging_dir, table_name, rows)

    def _complete(self, txn: PendingCommit) -> None:
        facts = self.written("facts", txn.merged) if txn.carried else txn.table("facts")
        super()._write(txn.folder, "dates", facts.select(*IMPORT_KEY).distinct())
        emptied_dirs = txn.emptied()
        for table_name in reversed(self.schemas):
            commit_dirs = self.folders(table_name, txn.merged)
            commit_dirs = (
                commit_dir.removeprefix(f"{self.root}/") for commit_dir in commit_dirs
            )
            txn.retired += [
                commit_dir
                for commit_dir in commit_dirs
                if commit_dir not in emptied_dirs
            ]


def _write_partitioned_by_day(
    rows: DataFrame, output_dir: str, *outer_partition_cols: str
) -> None:
    """Append rows as Parquet, partitioned by day.

    Rebalancing writes a low-volume day as one file and splits a high-volume day across tasks.
    """
    partition_cols = [*outer_partition_cols, "day"]
    sort_cols = [name for name in ("data_type", "game_name") if name in rows.columns]
    rows = rows.withColumn("day", F.to_date("date")).hint("rebalance", *partition_cols)
    rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
    rows.write.partitionBy(*partition_cols).parquet(output_dir, mode="append")
