"""A landing zone for the incoming Parquet files of one export."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.session import configure_session
from orderlake.sources.raw import get_raw_schema
from orderlake.sources.warehouse import Warehouse

PROGRESS = "progress"


@dataclass(frozen=True)
class LandingZone:
    """The input path, batch size and trigger of a streaming file source.

    With an ``interval`` such as ``"5 minutes"``, the stream keeps running; otherwise it stops once it has caught up.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        reader = configure_session(spark).readStream.schema(get_raw_schema(source))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def writer(self, df: DataFrame, target: Warehouse) -> DataStreamWriter:
        """Create a stream writer that checkpoints in ``target``, so restarting with the same target resumes the stream."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", target.path(PROGRESS)
        ).trigger(**trigger)

    def feed(
        self, source: str, target: Warehouse, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a stream that passes each raw micro-batch to ``process_batch``, which must be idempotent."""
        writer = self.writer(self.read(target.spark, source), target)
        return writer.foreachBatch(lambda batch, _: process_batch(batch)).start()
