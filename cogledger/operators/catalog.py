"""Register the fact table and its derived views as temporary views for SQL users."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.model import COUNTER_TYPES, FACT_COLUMNS
from cogledger.operators import overview
from cogledger.operators.balances import build_balances_sql
from cogledger.sources.fact_store import FactStore
from cogledger.sources.filesystem import literal

VIEW_NAMES = (
    "last_update",
    "last_data",
    "forces",
    *overview.LISTING_FILTERS,
    *COUNTER_TYPES,
)


def register_balance_views(facts: DataFrame) -> DataFrame:
    """Register ``raw_data`` and its balance views, and return the names of the balance views."""
    facts.createOrReplaceTempView("raw_data")
    _create_temp_views(facts.sparkSession, _balance_view_queries(facts.sparkSession))
    return facts.sparkSession.table("stat_views")


def register_views(facts: DataFrame) -> None:
    """Register a static fact DataFrame as ``raw_data``, along with all derived views."""
    register_balance_views(facts)
    overview.last_update(facts).createOrReplaceTempView("last_update")
    overview.last_data(facts).createOrReplaceTempView("last_data")
    _create_temp_views(facts.sparkSession, _latest_view_queries())


def register_store_views(store: FactStore) -> None:
    """Register the same views over a store, so that they automatically reflect later loads.

    The views are defined as SQL text that references the store's directories, which Spark lists
    again for each query. The latest imports are looked up in the store's small ``dates`` table, and
    only their day partitions are read.
    """
    facts_table, dates_table = (
        "parquet.`" + literal(store.open_folder(name)).replace("`", "``") + "`"
        for name in ("facts", "dates")
    )
    columns = ", ".join(FACT_COLUMNS)
    base_queries = {
        "raw_data": f"SELECT {columns} FROM {facts_table}",
        "last_update": f"SELECT max(date) AS date, game_name FROM {dates_table} GROUP BY game_name",
        "last_data": f"""
            WITH latest AS (SELECT * FROM last_update), recent AS (
                SELECT * FROM {facts_table}
                WHERE array_contains((SELECT collect_set(date(date)) FROM latest), date(day))
            )
            SELECT {columns} FROM recent LEFT SEMI JOIN latest USING (game_name, date)""",
    }
    _create_temp_views(
        store.spark,
        base_queries | _latest_view_queries() | _balance_view_queries(store.spark),
    )


def count_view_rows(spark: SparkSession) -> DataFrame:
    """Count the rows per game in each published view, including zero counts."""
    zero_counts = spark.table("last_update").select(
        "game_name",
        F.explode(F.lit(list(VIEW_NAMES))).alias("view_name"),
        F.lit(0).alias("rows"),
    )
    view_rows = [
        spark.table(name).select("game_name", F.lit(name), F.lit(1))
        for name in VIEW_NAMES
    ]
    all_rows = reduce(DataFrame.union, view_rows, zero_counts)
    return all_rows.groupBy("game_name", "view_name").agg(
        F.sum("rows").alias("row_count")
    )


def _latest_view_queries() -> dict[str, str]:
    queries = {"forces": """
            SELECT game_name, first.ig_tick, first.ig_date, force FROM (
                SELECT game_name, force, min(struct(ig_tick, ig_date)) AS first
                FROM last_data GROUP BY game_name, force
            )"""}
    for name, (data_type, subtype) in overview.LISTING_FILTERS.items():
        subtype_filter = f"AND data_subtype = '{subtype}'" if subtype else ""
        queries[name] = f"""
            SELECT game_name, force, ig_tick, ig_date, data_name, value
            FROM last_data WHERE data_type = '{data_type}' {subtype_filter}"""
    return queries


def _balance_view_queries(spark: SparkSession) -> dict[str, str]:
    queries = {
        name: f"SELECT * EXCEPT (data_type) FROM ({build_balances_sql(spark, 'raw_data', [name])})"
        for name in COUNTER_TYPES
    }
    quoted_names = ", ".join(map(repr, COUNTER_TYPES))
    return queries | {
        "stat_views": f"SELECT explode(array({quoted_names})) AS view_name"
    }


def _create_temp_views(spark: SparkSession, queries: dict[str, str]) -> None:
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
