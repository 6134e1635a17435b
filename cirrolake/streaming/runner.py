"""Write streams to tables with exactly-once semantics.

On restart, Spark replays the in-flight batch. Each table records the stream ID and batch ID in
the same commit as the batch's rows, so batches that are already committed can be skipped.
"""

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cirrolake.session import overridden
from cirrolake.sources.folders import Folder
from cirrolake.sources.landing import limit_listing_parallelism
from cirrolake.sources.tables import Progress, Table

BatchHandler = Callable[[DataFrame, Progress], object]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a checkpoint location and trigger.

    Without an ``interval``, it processes all available input and returns. With one, such as
    ``"5 minutes"``, it triggers at that interval until stopped. ``state_partitions`` is
    fixed by a stream's first run, and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def run(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Call ``handler`` with each micro-batch and the progress to record in its commits."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                Folder(spark, self.checkpoint).read_text("metadata")
            )["id"]
            handler(batch_df, Progress(f"stream-{stream_id}", batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with limit_listing_parallelism(spark):
            # A query copies the session config on startup, so queries must not start concurrently.
            with _query_start_lock, overridden(spark, self._state_settings(spark)):
                query = writer.start(checkpointLocation=self.checkpoint)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def run_stateful(
        self,
        stream_df: DataFrame,
        table: Table,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Like :meth:`run`, for a stateful stream whose handler writes to ``table``."""

        def process_batch(batch_df: DataFrame, progress: Progress) -> None:
            if table.has_seen(progress):
                # The batch must be evaluated to update the state store, even if its output is unused.
                batch_df.write.format("noop").mode("append").save()
            else:
                handler(batch_df, progress)

        self.run(stream_df, process_batch, output_mode)

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        """Return state store settings, using RocksDB to keep state off-heap unless the session sets a provider."""
        settings = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_ROCKSDB_SETTINGS)
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings
