"""Base class for the streaming jobs.

The jobs must count arbitrarily late rows, so they cannot use a watermark, and Spark's state store would
grow without bound. They keep their state in warehouse tables instead (see ``journal``). Spark commits a
micro-batch after its writes and replays an uncommitted one on restart, so every write must be idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wagelake.scratch import Scratch
from wagelake.sinks.warehouse import Warehouse


class StreamJob(ABC):
    """A job that applies micro-batches to a warehouse, where it also stores its checkpoint."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as the batch may be a replay."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as "1 minute", or with ``availableNow`` if omitted."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.warehouse.spark) as scratch:
                self.apply(batch_df, batch_id, scratch)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .option("checkpointLocation", self.warehouse.path(f"_progress/{self.name}"))
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data that is not yet committed, then stop."""
        self.start(stream_df).awaitTermination()
