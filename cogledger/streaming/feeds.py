"""Streaming file sources over directories of incoming Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cogledger.session import new_scratch_path, unless_set
from cogledger.sources import filesystem
from cogledger.streaming.job import StreamJob

_BYTES_PER_BATCH = 64 * 2**30

# Spark skips files that are this much older than the newest file. The default is one week.
_MAX_FILE_AGE = "1000000d"


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    schema: StructType | str,
    bytes_per_batch: int = _BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files of any age from a directory, recursively, in size-limited micro-batches."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(filesystem.literal(feed_dir), recursiveFileLookup=True)


def backfill(job: StreamJob, df: DataFrame, num_deliveries: int = 3) -> DataFrame:
    """Backfill a new job from a stored table, and return the job's result.

    Rows are hash-partitioned into deliveries in arbitrary order, and duplicate rows are assigned
    independently. Each delivery is moved into a feed directory, and the job then resumes from its
    checkpoint and processes all available data, as it would in a scheduled run.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    feed_dir = new_scratch_path(spark, "feed")
    delivery_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(num_deliveries)
    )
    conf = {
        # One concurrent writer per delivery lets tasks skip the sort before writing.
        "spark.sql.maxConcurrentOutputFileWriters": str(num_deliveries + 1),
        # Each state store partition adds fixed overhead per micro-batch, so use only one per core.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with unless_set(spark, conf):
        df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            staging_dir
        )
        for name in filesystem.list_folder(spark, staging_dir):
            if name.startswith("delivery="):
                filesystem.move(spark, f"{staging_dir}/{name}", f"{feed_dir}/{name}")
                job.start(read_feed(spark, feed_dir, df.schema)).awaitTermination()
    return job.result()
