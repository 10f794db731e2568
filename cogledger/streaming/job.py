"""Base class for streaming jobs, providing exactly-once writes and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cogledger.session import unless_set
from cogledger.sources.store import Store

# Messages can arrive arbitrarily late, so no watermark evicts state. RocksDB keeps that state on
# disk instead of the heap, changelog checkpointing uploads only each batch's changes, and row
# count tracking is disabled to avoid extra lookups.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to a store as one labelled commit.

    Spark replays any batch it has not recorded as complete. The label identifies batches that are
    already committed, which makes writes idempotent. The checkpoint is kept inside the store so
    that the two stay in sync.
    """

    output_mode = "append"

    def __init__(self, store: Store):
        self.store = store

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including stateful ones."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream as a single commit with this label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Without a trigger, process all available data and stop."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_stream")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._write_once)
        )
        with unless_set(stream.sparkSession, _STATE_STORE_DEFAULTS):
            return writer.start()

    def _write_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.store.has(label):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch.write.format("noop").mode("append").save()
        else:
            self.store.compact_if_due()
            self.write(batch, label)
