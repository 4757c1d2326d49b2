"""Base class for streaming jobs, which keeps the checkpoint and the table store in sync."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.incremental.store import Load, Store
from tallymill.runtime.session import listing_settings, parallelism, settings
from tallymill.runtime.storage import Location, is_missing_or_empty

_STREAM_SETTINGS = {
    # Results are written as they change, so no-data micro-batches would produce no output.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Keep state on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Incrementally updates the tables under ``root`` from a stream.

    Each micro-batch is applied as a load keyed by its batch id. If Spark replays the last batch
    after a restart, the store skips it, which gives exactly-once semantics. Jobs use no watermark,
    so a bad timestamp cannot cause subsequent rows to be dropped as late data.
    """

    source_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: Location) -> None:
        self.store = Store(spark, root)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply Spark's stateful operators, if the job uses any. They run in update mode."""
        return stream

    @abstractmethod
    def apply(self, load: Load, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main result as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        checkpoint = f"{self.store.root}/_checkpoint"
        if self.store.n_loads() and is_missing_or_empty(
            stream.sparkSession, checkpoint
        ):
            # Batch ids would reset, and new batches would be skipped as replays.
            raise FileNotFoundError(
                f"{checkpoint} is gone; start again under a new root"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not self.store.apply(
                batch_id, lambda load: self.apply(load, batch, batch_id)
            ):
                # Consume the replayed batch anyway, or Spark's state store will not advance.
                batch.write.format("noop").mode("append").save()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # State partitions are never coalesced, and each one is written in every batch.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(parallelism(stream.sparkSession))
        }
        with settings(stream.sparkSession, _STREAM_SETTINGS | shuffle_settings):
            return writer.start()

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Like :meth:`start`, but block until the query terminates."""
        spark = stream.sparkSession
        with settings(spark, {**listing_settings(spark), **self.source_settings}):
            self.start(stream, interval).awaitTermination()
