"""Load imports into the fact store, from a pair of files or from tables of staged lines."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogledger.model import IMPORT_KEY
from cogledger.operators.parsing import parse_imports
from cogledger.operators.sizing import lookup, checkpoint_with_size, checkpoint_rows
from cogledger.sources import filesystem
from cogledger.sources.fact_store import FactStore
from cogledger.sources.store import PendingCommit
from cogledger.sources.text import read_lines


def import_game(
    store: FactStore,
    log_path: str,
    tech_path: str,
    game_name: str,
    date: datetime | None = None,
) -> datetime:
    """Load one game's history log and tech file, and return the import date.

    The date defaults to the current UTC time, truncated to seconds. Nothing is written unless both
    files exist.
    """
    if log_path is None or tech_path is None or game_name is None:
        raise ValueError("an import needs a log path, a tech path and a game name")
    for path in (log_path, tech_path):
        if not path or not filesystem.is_file(store.spark, path):
            raise FileNotFoundError(f"no such file: {path}")
    date = date or datetime.now(UTC).replace(microsecond=0)
    date = date.astimezone(UTC).replace(tzinfo=None) if date.tzinfo else date
    log_lines, tech_lines = (
        read_lines(store.spark, path, game_name, date) for path in (log_path, tech_path)
    )
    append_imports(store, checkpoint_rows(log_lines), checkpoint_rows(tech_lines))
    return date


def append_imports(
    store: FactStore, log_lines: DataFrame, tech_lines: DataFrame
) -> None:
    """Append the parsed facts and rejections to the store without checking for existing imports."""
    store.commit(**_build_import_tables(log_lines, tech_lines))


def replace_imports(
    store: FactStore,
    log_lines: DataFrame,
    tech_lines: DataFrame,
    audit: Callable[[PendingCommit], None] | None = None,
) -> None:
    """Load the given imports, overwriting any stored import with the same game and date.

    The operation is idempotent, and an import that produces no facts leaves the stored facts
    unchanged. ``audit`` receives the pending commit once the new rows are written, and can abort
    the load by raising an exception.
    """
    with store.transaction() as txn:
        txn.write(**_build_import_tables(log_lines, tech_lines))
        if audit:
            audit(txn)
        store.displace(txn, "facts", txn.table("facts"))
        store.displace(txn, "rejections", txn.table("imports"))


def load_pending(
    store: FactStore,
    log_lines: DataFrame,
    tech_lines: DataFrame,
    instalments: int = 1,
    stop_after: int | None = None,
) -> int:
    """Load the imports that are not yet committed to the store, and return the number loaded.

    The imports are split into ``instalments`` batches, each committed separately, so a failure
    loses at most one batch. ``stop_after`` limits the number of batches, to fit a time window. In
    either case, calling this again resumes with the remaining imports.
    """
    completed = store.table("imports")
    pending = checkpoint_rows(
        _get_distinct_imports(log_lines, tech_lines).join(
            completed, list(IMPORT_KEY), "left_anti"
        )
    )
    n_loaded = 0
    for batch in pending.randomSplit([1.0] * instalments, seed=0)[:stop_after]:
        imports = checkpoint_with_size(batch)
        if imports.count:
            batch_log_lines, batch_tech_lines = (
                lookup(lines, imports, IMPORT_KEY, "left_semi", spread_by=["line_pos"])
                for lines in (log_lines, tech_lines)
            )
            append_imports(store, batch_log_lines, batch_tech_lines)
            n_loaded += imports.count
    return n_loaded


def summarise_imports(store: FactStore) -> DataFrame:
    """Return the fact counts, rejection counts and last tick of each completed import."""
    return count_load_outcomes(
        *store.tables("imports", "facts", "rejections"), IMPORT_KEY
    )


def count_load_outcomes(
    loads: DataFrame,
    facts: DataFrame,
    rejections: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Count the facts and rejections per load, returning zeros for ``loads`` that have none."""
    accepted = facts.select(
        *key_columns, F.concat("source", F.lit("_facts")).alias("outcome"), "ig_tick"
    )
    rejection_type = F.when(F.isnull("token"), "rejected_lines").otherwise(
        "rejected_tokens"
    )
    rejected = rejections.select(*key_columns, rejection_type, F.lit(None))
    placeholders = loads.select(*key_columns, F.lit(None), F.lit(None))
    outcomes = ("log_facts", "tech_facts", "rejected_lines", "rejected_tokens")
    return (
        accepted.union(rejected)
        .union(placeholders)
        .groupBy(*key_columns)
        .agg(
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
            F.max("ig_tick").alias("last_tick"),
        )
    )


def _build_import_tables(
    log_lines: DataFrame, tech_lines: DataFrame
) -> dict[str, DataFrame]:
    outcomes = parse_imports(log_lines, tech_lines).outcomes
    return {
        "outcomes": outcomes,
        "imports": _get_distinct_imports(log_lines, tech_lines),
    }


def _get_distinct_imports(
    df: DataFrame, other_df: DataFrame | None = None
) -> DataFrame:
    imports = df.select(*IMPORT_KEY)
    return (
        imports if other_df is None else imports.union(other_df.select(*IMPORT_KEY))
    ).distinct()
