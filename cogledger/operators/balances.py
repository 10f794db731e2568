"""Balances: INPUT counters (produced, killed, built) minus OUTPUT counters (used, lost, removed).

The queries are written in SQL so that a published view re-detects its hot keys on every read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.functions.kinds import is_fact_type
from cogledger.functions.numbers import numeric_prefix_sql
from cogledger.model import COUNTER_TYPES

# Join key for the INPUT and OUTPUT sides of a stored balance.
BALANCE_KEY = ("date", "game_name", "force", "ig_tick", "data_type", "data_name")
_BALANCE_COLUMNS = (
    *BALANCE_KEY[:4],
    "input_ig_date ig_date",
    *BALANCE_KEY[4:],
    "input",
    "output",
    "stock",
)

# A key is hot if its join produces more than _TILE_SIDE ** 2 rows.
_TILE_SIDE = 1000
_ROWS_PER_SALT_BUCKET = 100
_SAMPLE_FRACTION = 0.02

# Keys ranked below this limit produce too small a share of the join output to cause stragglers.
_MAX_HOT_KEYS = 10_000


def join_inputs_outputs(
    facts: DataFrame,
    types: Sequence[str],
    join_key: Sequence[str],
    side_columns: Sequence[str],
) -> DataFrame:
    """Inner join INPUT and OUTPUT facts on ``join_key``.

    Returns the key, both values as ``input`` and ``output``, their difference as ``stock``, and
    each of ``side_columns`` once per side. Unmatched rows are dropped, and duplicate keys fan out.
    """
    spark = facts.sparkSession
    # Both queries return the same rows, so a sample is enough to decide if the plain join will do.
    sample = (
        facts.filter(is_fact_type(types))
        .select(F.xxhash64(*join_key).alias("key"))
        .sample(_SAMPLE_FRACTION, 0)
    )
    if (
        sample.groupBy("key")
        .count()
        .filter(F.col("count") > _SAMPLE_FRACTION * _TILE_SIDE)
        .count()
    ):
        return spark.sql(
            _skew_join_sql(spark, "{facts}", types, join_key, side_columns), facts=facts
        )
    query = f"""
        {_input_output_ctes("{facts}", types, join_key, side_columns)}
        SELECT /*+ MERGE(outputs) */ {_pair_select_list(join_key, side_columns)}
        FROM inputs JOIN outputs USING ({", ".join(join_key)})"""
    return spark.sql(query, facts=facts)


def balances(facts: DataFrame, types: Sequence[str] = COUNTER_TYPES) -> DataFrame:
    """Compute the balance of each ``data_name`` at every logged tick of every import."""
    return join_inputs_outputs(facts, types, BALANCE_KEY, ["ig_date"]).selectExpr(
        *_BALANCE_COLUMNS
    )


def compute_balance(facts: DataFrame, data_type: str) -> DataFrame:
    """Compute the balances for a single counter type."""
    return balances(facts, [data_type]).drop("data_type")


def build_balances_sql(spark: SparkSession, table: str, types: Sequence[str]) -> str:
    """Build the ``balances`` query for a named table, handling any skew it may develop later."""
    join_sql = _skew_join_sql(spark, table, types, BALANCE_KEY, ["ig_date"])
    return f"SELECT {', '.join(_BALANCE_COLUMNS)} FROM ({join_sql})"


def _input_output_ctes(
    table: str,
    types: Sequence[str],
    join_key: Sequence[str],
    side_columns: Sequence[str],
) -> str:
    """Build the ``inputs`` and ``outputs`` CTEs, parsing numbers once per fact before the join."""

    def build_side_cte(side: str) -> str:
        select_list = ", ".join(
            [*join_key, *(f"{column} AS {side}_{column}" for column in side_columns)]
        )
        return f"""
            {side}s AS (
                SELECT {select_list}, value AS {side}, {numeric_prefix_sql("value")} AS {side}_number
                FROM sides WHERE data_subtype = '{side.upper()}'
            )"""

    filtered_sql = (
        f"SELECT * FROM {table} WHERE data_type IN ({', '.join(map(repr, types))})"
    )
    return f"WITH sides AS ({filtered_sql}), {build_side_cte('input')}, {build_side_cte('output')}"


def _pair_select_list(join_key: Sequence[str], side_columns: Sequence[str]) -> str:
    prefixed_columns = (f"input_{column}, output_{column}" for column in side_columns)
    return ", ".join(
        [
            *join_key,
            *prefixed_columns,
            "input, output, input_number - output_number AS stock",
        ]
    )


def _skew_join_sql(
    spark: SparkSession,
    table: str,
    types: Sequence[str],
    join_key: Sequence[str],
    side_columns: Sequence[str],
) -> str:
    """Build a query that salts hot keys into a grid of tiles and joins all other keys directly.

    Adaptive query execution detects skew by input size, so it would leave a key's m * n output rows
    to a single task. Duplicate facts are counted and split into salt buckets so that they are also
    distributed across tiles.
    """
    key_sql = ", ".join(join_key)
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def build_side_ctes(side: str, other_side: str) -> str:
        return f"""
            usual_{side}s AS (
                SELECT /*+ BROADCAST(hot) */ *
                FROM {side}s LEFT ANTI JOIN hot ON xxhash64({key_sql}) = key_hash
            ), counted_{side}s AS (
                SELECT /*+ BROADCAST(hot) */ *, count(*) AS copies
                FROM {side}s JOIN hot ON xxhash64({key_sql}) = key_hash GROUP BY ALL
            ), {side}_lots AS (
                SELECT *, least(copies - first_copy, {_ROWS_PER_SALT_BUCKET}) AS {side}_copies,
                    pmod(xxhash64(*), {side}_tiles) AS {side}_tile
                FROM counted_{side}s
                LATERAL VIEW explode(sequence(0, copies - 1, {_ROWS_PER_SALT_BUCKET})) AS first_copy
            ), tiled_{side}s AS (
                SELECT /*+ REPARTITION({num_partitions}, {key_sql}, input_tile, output_tile) */ *,
                    explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile
                FROM {side}_lots
            )"""

    return f"""
        {_input_output_ctes(table, types, join_key, side_columns)}, sizes AS (
            SELECT xxhash64({key_sql}) AS key_hash,
                count_if(data_subtype = 'INPUT') / {_TILE_SIDE} AS m,
                count_if(data_subtype = 'OUTPUT') / {_TILE_SIDE} AS n
            FROM sides GROUP BY ALL
        ), hot AS (
            SELECT key_hash,
                least(ceil(m), {num_partitions}) AS input_tiles, least(ceil(n), {num_partitions}) AS output_tiles
            FROM sizes WHERE m * n > 1 ORDER BY m * n DESC, key_hash LIMIT {_MAX_HOT_KEYS}
        ), {build_side_ctes("input", "output")}, {build_side_ctes("output", "input")}
        SELECT /*+ MERGE(usual_outputs) */ {_pair_select_list(join_key, side_columns)}
        FROM usual_inputs JOIN usual_outputs USING ({key_sql})
        UNION ALL
        SELECT /*+ MERGE(tiled_outputs) */ {_pair_select_list(join_key, side_columns)}
        FROM tiled_inputs JOIN tiled_outputs USING ({key_sql}, input_tile, output_tile)
        LATERAL VIEW explode(sequence(1, input_copies * output_copies)) AS copy"""
