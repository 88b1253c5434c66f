"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerdock.sources.write_once import WriteOnceTable

BATCH_ID = "batch_id"

# Batch ID for a job's initial state, written before any input is processed.
INITIAL_BATCH = -1

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one shared ``folder``.

    After a failure, Spark replays the last batch with the same ID and rows. Table writes are
    idempotent per batch ID, which gives exactly-once semantics.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with the given ``trigger``, e.g. ``availableNow=True``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
        )
        with starting_with(stream_df.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def batch_table(self, name: str, schema: StructType | str) -> WriteOnceTable:
        return WriteOnceTable(self.spark, f"{self.folder}/{name}", schema, BATCH_ID)


def drain_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, as Spark only commits state for consumed batches."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config. Streams started in the block keep their own copy."""
    with _START_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
