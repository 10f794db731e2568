"""Intermediate results materialized as Parquet in the shared scratch directory."""

from pyspark.sql import DataFrame

from cogledger.session import new_scratch_path, unless_set
from cogledger.sources import filesystem

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be several megabytes, so check the row group size starting from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchTable:
    """A DataFrame materialized to a new directory, so executor loss cannot change or lose its rows.

    Upstream shuffle files are cleaned up as soon as the write finishes. Combined with ``drop``,
    this lets a multi-step job retain only the data that its next step reads.
    """

    def __init__(self, rows: DataFrame, prefix: str):
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, prefix)
        with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.options(**_WRITE_OPTIONS).parquet(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(
            filesystem.literal(self._folder)
        )

    def drop(self) -> None:
        """Delete the table's directory. ``rows`` must not be read afterwards."""
        fs, hadoop_path = filesystem.resolve(self.rows.sparkSession, self._folder)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.drop()
