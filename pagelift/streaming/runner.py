"""Helpers for starting micro-batch queries and awaiting their termination."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagelift.sources.tables import stream_table


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available data and stops, which suits scheduled jobs. With ``every`` (such as
    ``"1 minute"``) it keeps running. ``files_per_batch`` limits the batch size, and so the work lost on failure.
    """

    files_per_batch: int | None = 1000
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        out: str,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Run the query, passing each micro-batch to ``handler``, which must be idempotent for a given batch ID."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger)
        )
        writer.start(checkpointLocation=f"{out}/checkpoint").awaitTermination()


def run_micro_batches(
    spark: SparkSession, out: str, step: Callable[[], bool], every: str | None = None
) -> None:
    """Call ``step`` once per micro-batch until it returns False.

    Used by streams that read from the API. Their per-account positions are too large for a source offset, so each
    step reads them from a table and commits the new positions as its last action.
    """
    finished = threading.Event()

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        if not finished.is_set() and not step():
            finished.set()

    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = rate_stream.writeStream.foreachBatch(process_batch).trigger(
        processingTime=every or "0 seconds"
    )
    query = writer.start(checkpointLocation=f"{out}/checkpoint")
    try:
        while query.isActive and not finished.wait(0.2):
            pass
    finally:
        query.stop()
    if not finished.is_set():
        query.awaitTermination()
