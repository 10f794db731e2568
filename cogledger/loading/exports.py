"""Export each game to a self-contained Parquet folder that players can archive or share."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cogledger.model import FACT_COLUMNS, FACT_SCHEMA
from cogledger.operators.sizing import lookup
from cogledger.session import unless_set
from cogledger.sources.filesystem import literal


def safe_folder_name(game_name: Column) -> Column:
    """Return a short, path-safe folder name: a readable slug plus a hash of the exact game name."""
    slug = F.substring(
        F.lower(F.regexp_replace(game_name, "[^A-Za-z0-9]+", "-")), 1, 40
    )
    return F.concat(slug, F.lit("_"), F.substring(F.sha2(game_name, 256), 1, 32))


def export_games(facts: DataFrame, folder: str) -> None:
    """Write each game's facts, with all their columns, to ``<folder>/game=<folder name>``.

    The rebalance hint writes a small game as one file and splits a large one across several tasks.
    """
    games = (
        facts.select("game_name")
        .distinct()
        .withColumn("game", safe_folder_name(F.col("game_name")))
    )
    facts_with_folder = lookup(
        facts, games, ["game_name"], spread_by=["force", "ig_tick"]
    )
    rebalanced = facts_with_folder.select(*FACT_COLUMNS, "game").hint(
        "rebalance", "game"
    )
    rebalanced.write.partitionBy("game").parquet(folder)


def read_game(spark: SparkSession, folder: str, game_name: str) -> DataFrame:
    """Read the facts of one exported game, scanning only its own folder."""
    (folder_name,) = spark.range(1).select(safe_folder_name(F.lit(game_name))).first()
    return spark.read.schema(FACT_SCHEMA).parquet(
        literal(f"{folder}/game={folder_name}")
    )


def describe_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exports and return each game's location and summary statistics."""
    # Cap partition discovery parallelism; Spark would otherwise run one listing task per game.
    parallelism = spark.conf.get("spark.sql.shuffle.partitions")
    with unless_set(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        exported = spark.read.schema(f"{FACT_SCHEMA}, game string").parquet(
            literal(folder)
        )
    summary = exported.groupBy("game_name", F.col("game").alias("location")).agg(
        F.count_distinct("date").alias("imports"),
        F.count("*").alias("facts"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return summary.withColumn(
        "location", F.concat(F.lit(f"{folder}/game="), "location")
    )
