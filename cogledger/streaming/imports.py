"""Streaming jobs that process complete imports."""

from pyspark.sql import DataFrame, SparkSession

from cogledger.loading.current import LatestImportTable
from cogledger.loading.requests import load_requests
from cogledger.sources.fact_store import FactStore
from cogledger.sources.text import LandingZone
from cogledger.streaming.job import StreamJob


class LoaderService(StreamJob):
    """Validate and load each import request as it arrives, and record its outcome."""

    def __init__(self, spark: SparkSession, root: str, inbox: LandingZone):
        super().__init__(FactStore(spark, root))
        self.inbox = inbox

    def write(self, batch: DataFrame, label: str) -> None:
        load_requests(self.store, batch, self.inbox, label)

    def result(self) -> DataFrame:
        return self.store.table("requests")


class LatestImports(StreamJob):
    """Maintain the latest import for each game from a stream of facts."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(LatestImportTable(spark, root))

    def write(self, batch: DataFrame, label: str) -> None:
        self.store.refresh(batch, label)

    def result(self) -> DataFrame:
        return self.store.facts()
