"""Size thresholds that control a job's execution strategy. They never affect its results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer limit that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast join side; larger sides use a salted shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.cogledger.broadcastBytes", 64 * 2**20)

# Maximum rows per join key that a task may receive before the key is salted.
ROWS_PER_KEY = ConfigLimit("spark.cogledger.rowsPerKey", 1_000_000)

# Target number of rows per task for sorting and grouping.
ROWS_PER_TASK = ConfigLimit("spark.cogledger.rowsPerTask", 250_000)

# Maximum rows per group that a task may hold in memory; larger groups are processed with joins.
GROUP_ROWS = ConfigLimit("spark.cogledger.groupRows", 200_000)

# Number of edges per additional task when traversing a tech tree from every research.
SEARCH_EDGES = ConfigLimit("spark.cogledger.searchEdges", 2_000)
