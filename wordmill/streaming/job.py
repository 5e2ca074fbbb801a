"""Base class for streaming jobs, providing checkpointing and exactly-once output."""

import logging
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordmill.runtime.session import default_settings
from wordmill.sources.commits import CommittedFolder, Transaction

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and results in one ``folder`` on shared storage.

    Spark may replay a batch after a failure. Commits are keyed by batch ID, which makes writes idempotent:
    a replayed batch is detected and its results are not written twice.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = CommittedFolder(spark, f"{folder}/output")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state persists across batches."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, transaction: Transaction) -> None:
        """Write the output for one micro-batch of the prepared stream."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the job's output table as of the latest commit."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.commit_batch)
        )
        # The query copies the session config on startup.
        with _stream_settings(stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process the input that has arrived since the last run, then stop."""
        # File sources read the session config rather than the query's copy, so keep it applied for the whole run.
        with _stream_settings(stream.sparkSession):
            self.start(stream, availableNow=True).awaitTermination()

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            # Spark only commits state once the batch is consumed, so write it to the noop sink.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.transaction(batch_id) as transaction:
            self.write_batch(batch, transaction)
        log.info("%s committed batch %d", type(self).__name__, batch_id)


def _stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies streaming defaults for settings the session has not configured."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # State grows with the corpus, so use RocksDB to keep it on disk.
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Spark would otherwise launch one file listing task per new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    if spark.sparkContext.master.startswith("local"):
        # Limit shuffle partitions, since each commits its own state store in every batch.
        defaults["spark.sql.shuffle.partitions"] = parallelism
    return default_settings(spark, defaults)
