"""Latest-state tables, updated incrementally from new facts without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.model import COUNTER_KEY, COUNTER_TYPES, FACT_SCHEMA, SIDES
from cogledger.operators import overview
from cogledger.operators.counters import select_amounts
from cogledger.operators.sizing import checkpoint_with_size, checkpoint_rows
from cogledger.sources.store import Commit, KeyedTable, Store

_COUNTER_SCHEMA = (
    "game_name string, force string, data_type string, data_subtype string, data_name string, "
    "date timestamp_ntz, ig_tick bigint, amount double, action string"
)
# A counter's latest fact is the one with the greatest values in these columns, compared in order.
_RECENCY_COLUMNS = ("date", "ig_tick", "amount")


class CounterTable(KeyedTable):
    """The latest value of every production, kill and build counter."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _COUNTER_SCHEMA, COUNTER_KEY)

    def merge(self, facts: DataFrame) -> None:
        """Upsert new facts. Duplicate and older facts are ignored, so a merge is safe to retry."""
        latest = select_amounts(facts, COUNTER_TYPES, SIDES).groupBy(*COUNTER_KEY)
        latest = latest.agg(F.max(F.struct(*_RECENCY_COLUMNS)).alias("new"))
        if self.version():
            # Used twice below: to filter the stored counters, and to compare against them.
            latest = checkpoint_rows(latest)
        stored = self.rows(among=latest).select(
            *COUNTER_KEY, F.struct(*_RECENCY_COLUMNS).alias("old")
        )
        action = F.when(F.isnull("old"), "inserted").when(
            F.col("new") > F.col("old"), "updated"
        )
        merged = latest.join(stored, list(COUNTER_KEY), "left").withColumn(
            "action", action
        )
        self.upsert(
            merged.dropna(subset="action").select(*COUNTER_KEY, "new.*", "action")
        )

    def counters(self) -> DataFrame:
        """Return all counters, with the ``action`` that the last merge applied to each."""
        commits = self.live_commits()
        last_commit_id = commits[-1].id if commits else None
        action = F.when(
            F.col("commit") == F.lit(last_commit_id), F.col("action")
        ).otherwise("kept")
        return (
            self._current("rows", commits).withColumn("action", action).drop("commit")
        )


class LatestImportTable(Store):
    """The facts of each game's latest import, plus a small table of those imports' dates."""

    supersedes = True

    def __init__(self, spark: SparkSession, root: str):
        schemas = {
            "facts": FACT_SCHEMA,
            "dates": "game_name string, date timestamp_ntz",
        }
        super().__init__(spark, root, schemas)

    def facts(self) -> DataFrame:
        return self.table("facts")

    def refresh(self, new_facts: DataFrame, label: str = "") -> None:
        """Apply new facts incrementally, reading only the stored dates.

        A newer import replaces its game's rows, additional rows for the current import are
        appended, and a late-arriving older import is ignored.
        """
        self.compact_if_due()
        stored_dates = self.table("dates").withColumnRenamed("date", "stored")
        dates = overview.last_update(new_facts).join(stored_dates, "game_name", "left")
        latest_imports = checkpoint_with_size(
            dates.filter(F.col("date") >= F.coalesce("stored", "date")).drop("stored")
        )
        self.commit(
            label,
            facts=overview.filter_by_imports(new_facts, latest_imports),
            dates=latest_imports.rows,
        )

    def _current(self, name: str, commits: list[Commit]) -> DataFrame:
        dates = overview.last_update(self.written("dates", commits))
        return (
            dates
            if name == "dates"
            else overview.filter_by_imports(self.written(name, commits), dates)
        )
