"""Base class for streaming jobs: file ingestion, checkpointing and query lifecycle."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dealprism.scratch import staged
from dealprism.session import is_local_session, session_settings
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import SOURCE_SCHEMAS

logger = logging.getLogger(__name__)

# Keep state off-heap in RocksDB and checkpoint only the changelog after each batch.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Streams its `feeds` from Parquet files in `<inbox>/<feed>`; all other tables are static.

    Tables and checkpoints are stored in the output directory, so a new job using the same
    directory resumes where the previous one stopped.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, sources: Sources, output_dir: str):
        self.spark = sources.spark
        self.sources = sources
        self.output_dir = output_dir

    @abstractmethod
    def sinks(self, streams: Sources) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, given sources whose `feeds` are streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table."""

    def start(
        self,
        inbox_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval` or with `availableNow` if it is unset."""
        streams = {
            feed: self._read_feed(inbox_dir, feed, files_per_batch)
            for feed in self.feeds
        }
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        sinks = self.sinks(self.sources.with_tables(streams))
        with session_settings(self.spark, self._stream_settings()):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=self.progress_dir(name)
                )
                for name, sink in sinks.items()
            ]

    def catch_up(self, inbox_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        queries = self.start(inbox_dir, files_per_batch=files_per_batch)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def progress_dir(self, sink_name: str) -> str:
        """Return the checkpoint directory for the given sink."""
        return f"{self.output_dir}/_progress/{sink_name}"

    def each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame], None]
    ) -> DataStreamWriter:
        """Pass each micro-batch to `handler`, which must be idempotent as batches may be replayed.

        The batch is staged first. This materializes it once, gives Spark size statistics, and moves
        the remaining work to the job's own session, where adaptive query execution is available.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staged(self.spark, batch_df) as staged_df:
                handler(staged_df)
            logger.info("stored batch %d in %s", batch_id, self.output_dir)

        return df.writeStream.foreachBatch(process_batch)

    def _read_feed(
        self, inbox_dir: str, feed: str, files_per_batch: int | None
    ) -> DataFrame:
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[feed]).options(**options)
        return reader.parquet(f"{inbox_dir}/{feed}")

    def _stream_settings(self) -> dict[str, str]:
        """Return the streaming session settings.

        Each shuffle partition has its own state store, so local mode uses one partition per core.
        """
        if not is_local_session(self.spark):
            return _STATE_STORE_CONFIG
        num_cores = self.spark.sparkContext.defaultParallelism
        return {**_STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": str(num_cores)}
