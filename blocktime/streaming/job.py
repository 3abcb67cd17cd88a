"""Common streaming job runner with warehouse checkpoints and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blocktime.session import override_shuffle_partitions
from blocktime.storage.table import BatchId
from blocktime.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``write`` callback that saves each micro-batch to the warehouse.

    On restart, Spark replays the last micro-batch with the same batch ID. ``write`` passes that ID to
    every table, and tables skip batches they have already committed, giving exactly-once writes.

    A stateful stream opens and commits one state store per shuffle partition in every batch. For streams
    with few keys, set ``state_partitions`` to override the partition count tuned for batch jobs.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    write: Callable[[DataFrame, BatchId], None]
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Without a ``trigger_interval``, it stops once it has caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_number: self.write(
                    batch_df, BatchId(self.name, batch_number)
                )
            )
            .trigger(**trigger)
        )
        if self.state_partitions is None:
            return writer.start()
        # A query copies the session config at startup, so a temporary override is enough.
        with override_shuffle_partitions(self.rows.sparkSession, self.state_partitions):
            return writer.start()

    def run(self, trigger_interval: str | None = None) -> None:
        """Start the job and block until it has caught up or, with a ``trigger_interval``, until it is stopped."""
        query = self.start(trigger_interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
