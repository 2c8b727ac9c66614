"""Trigger and checkpoint configuration for starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    ``folder`` is the job's own directory on shared storage, holding its checkpoint and intermediate state.
    ``every`` is the trigger interval, such as ``"10 minutes"``. Without it, the query processes the data that
    has arrived since the last run and then stops.
    """

    folder: str
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch of ``stream`` and its batch ID."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
