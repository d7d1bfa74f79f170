"""Base class for streaming jobs, covering the file source, checkpointing and query lifecycle."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillsight import schemas
from tillsight.session import SHUFFLE_PARTITIONS, default_partition_count
from tillsight.sources.files import Folder

# Use RocksDB because exact deduplication keeps every line in state, which is too large for the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _default_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs while a query starts. The query keeps its own copy."""
    defaults = {**STATE_SETTINGS, SHUFFLE_PARTITIONS: default_partition_count(spark)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Incrementally updates tables under ``output`` from the files that arrive in ``inbox``.

    On restart, Spark replays at most the last micro-batch from the checkpoint under ``output``. Every
    job writes its batches idempotently, which gives exactly-once results.
    """

    output_mode = "append"

    # By default a micro-batch reads all pending files. With a limit, it reads the oldest first.
    max_batch_bytes: int | None = None

    def __init__(self, inbox: Folder, output: Folder):
        self.spark = output.spark
        self.inbox = inbox
        self.output = output

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch. A replayed batch has the same ``batch_name``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the job, triggering every ``interval`` if given, or otherwise with an available-now trigger."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _QUERY_START_LOCK, _default_stream_settings(self.spark):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=(self.output / "checkpoints" / name).path
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> list[StreamingQuery]:
        """Process all pending files and wait for completion, as in a scheduled run."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return queries

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.stream().writeStream.outputMode(self.output_mode)
        return {
            "main": writer.foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
        }

    def reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxBytesPerTrigger", self.max_batch_bytes)
            if self.max_batch_bytes
            else reader
        )

    def feed(self) -> DataFrame:
        """Read the Parquet files in the inbox as a stream of feed messages."""
        return self.reader().schema(schemas.FEED).parquet(self.inbox.pattern)
