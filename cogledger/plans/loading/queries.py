"""Jobs that write tables. Each creates a new store and returns its resulting contents."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.loading import exports, imports, requests
from cogledger.loading.current import CounterTable, LatestImportTable
from cogledger.operators import history, parsing
from cogledger.operators.sizing import bounded_splits, checkpoint_rows
from cogledger.plans.inputs import (
    read_lines_for_parsing,
    create_store_with_history,
    read_stored_facts,
    stage_uploaded_files,
    read_pending_lines,
)
from cogledger.session import new_scratch_path
from cogledger.sources.fact_store import FactStore
from cogledger.sources.filesystem import literal
from cogledger.sources.store import PendingCommit, save
from cogledger.sources.tables import read_table


def import_game_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files for every import request and return the resulting fact table.

    This is the bulk version of ``imports.import_game``, which takes one request's three arguments.
    """
    store = FactStore(spark, new_scratch_path(spark, "facts"))
    import_requests = read_table(spark, data_dir, "import_requests")
    requests.load_requests(
        store, import_requests, stage_uploaded_files(spark, data_dir)
    )
    return store.facts()


def validate_import_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import requests, reporting invalid requests, file lengths and which would merge."""
    import_requests = read_table(spark, data_dir, "import_requests")
    return requests.dry_run(
        import_requests, read_table(spark, data_dir, "upload_files")
    )


def append_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending imports to the stored history and return the updated fact table."""
    store = create_store_with_history(spark, data_dir)
    imports.append_imports(store, *read_pending_lines(spark, data_dir))
    return store.facts()


def replace_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending imports, overwriting stored imports with the same game and date."""
    store = create_store_with_history(spark, data_dir)
    imports.replace_imports(store, *read_pending_lines(spark, data_dir))
    return store.facts()


def resume_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending imports over several runs and summarise each stored import.

    The first run stops halfway. Later runs resume from the store's state alone and repeat until
    nothing is left to load.
    """
    store_path = new_scratch_path(spark, "facts")
    pending_lines = read_pending_lines(spark, data_dir)
    imports.load_pending(
        FactStore(spark, store_path), *pending_lines, instalments=2, stop_after=1
    )
    while imports.load_pending(FactStore(spark, store_path), *pending_lines):
        pass
    return imports.summarise_imports(FactStore(spark, store_path))


def merge_current_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each counter's latest value, upsert from the pending logs, and report what changed."""
    table = CounterTable(spark, new_scratch_path(spark, "counters"))
    table.merge(read_stored_facts(spark, data_dir))
    table.merge(
        parsing.parse_logs(read_lines_for_parsing(spark, data_dir, "log_lines")).facts
    )
    return table.counters()


def refresh_last_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise each game's latest import, then refresh it from the pending files."""
    table = LatestImportTable(spark, new_scratch_path(spark, "latest"))
    table.refresh(read_stored_facts(spark, data_dir))
    table.refresh(parsing.parse_imports(*read_pending_lines(spark, data_dir)).facts)
    return table.facts()


def export_game_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to one directory per game, then read back and summarise each export."""
    export_path = new_scratch_path(spark, "games")
    exports.export_games(read_stored_facts(spark, data_dir), export_path)
    return exports.describe_exports(spark, export_path)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated history, with the range of imports that contain each fact."""
    facts = read_stored_facts(spark, data_dir)
    with bounded_splits(facts):
        return save(history.compact(facts), new_scratch_path(spark, "history"))


def stitch_game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one merged history per game, retaining gameplay that is missing from newer logs."""
    pending_facts = parsing.parse_logs(
        read_lines_for_parsing(spark, data_dir, "log_lines")
    ).facts
    merged_history = history.merge_import_history(
        read_stored_facts(spark, data_dir), pending_facts
    )
    return save(merged_history, new_scratch_path(spark, "history"))


def open_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the fact folder as external readers see it across an aborted load, a retry and compaction."""
    store = create_store_with_history(spark, data_dir)
    pending_lines = read_pending_lines(spark, data_dir)

    def take_snapshot(stage: str) -> DataFrame:
        parquet_df = spark.read.parquet(literal(store.open_folder("facts")))
        return checkpoint_rows(
            history.import_sizes(parquet_df).select(F.lit(stage).alias("stage"), "*")
        )

    def abort_commit(_: PendingCommit) -> None:
        raise InterruptedError

    after_create = take_snapshot("created")
    with suppress(InterruptedError):
        imports.replace_imports(store, *pending_lines, audit=abort_commit)
    after_abort = take_snapshot("stopped")
    imports.replace_imports(store, *pending_lines)
    after_replace = take_snapshot("replaced")
    store.compact()
    return (
        after_create.union(after_abort)
        .union(after_replace)
        .union(take_snapshot("merged"))
    )
