"""Deduplicate and annotate an unbounded stream of posts, using a watermark to limit state to recent days."""

import json
import logging
from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    sha2,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wordmill.functions.keys import document_key
from wordmill.operators.documents import rejection_reason
from wordmill.runtime.session import cached
from wordmill.runtime.storage import SharedPath
from wordmill.sources.commits import Transaction
from wordmill.streaming.job import StreamJob

# To limit skew, hot keys are deduplicated in this many salt buckets before the final deduplication in one task.
_NUM_SALT_BUCKETS = 16

log = logging.getLogger(__name__)


class ExpiringStream(StreamJob):
    """Annotate on-time posts once. Expects ``identifier, text, posted_at, collected_at`` ordered by ``collected_at``.

    A row is ``undated`` if ``posted_at`` is null or after ``collected_at``, and ``late`` if it was collected more than
    ``allowed_lateness`` after posting. These rows are rejected whether or not their text was seen before, as are
    ``null_id`` and ``too_long`` rows. The remaining rows are deduplicated on identifier, text and ``posted_at``.
    Lateness depends only on a row's own timestamps, so batch boundaries and restarts do not affect it.

    The state holds a 16-byte key per post, which is evicted once event time has advanced by twice the allowed lateness.
    Rows may therefore be out of order by less than the allowed lateness. A row that is further behind an earlier batch
    cannot be distinguished from a duplicate: unless Spark still emits it, it is rejected as ``out_of_order``.

    The documents passed to ``annotate`` also include ``text_sha256`` and ``posted_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        annotate: Callable[[DataFrame], DataFrame],
        allowed_lateness: timedelta = timedelta(days=7),
        language: str = "en",
    ):
        if allowed_lateness < timedelta(seconds=1):
            raise ValueError("The allowed lateness must be a second or more")
        super().__init__(spark, folder)
        self.annotate = annotate
        self.lateness_micros = allowed_lateness // timedelta(microseconds=1)
        self.language = language
        self._query: StreamingQuery | None = None
        self._last_reported = -1

    def prepare(self, stream: DataFrame) -> DataFrame:
        posted_micros = unix_micros("posted_at")
        delay = unix_micros("collected_at") - posted_micros
        timing_reason = when(delay.isNull() | (delay < 0), "undated").when(
            delay > self.lateness_micros, "late"
        )
        dedup_key = document_key(
            concat_ws("@", "identifier", posted_micros.cast("string")), col("text")
        )
        validated = (
            stream.select("identifier", "text", "posted_at", "collected_at")
            .withColumn(
                "reason",
                coalesce(rejection_reason(), when(isnotnull("text"), timing_reason)),
            )
            .withColumn(
                "doc_key", when(isnull("reason") & isnotnull("text"), dedup_key)
            )
        )
        # Null-key rows also advance the watermark: Spark cannot push the filter that drops them below it.
        new_keys = (
            validated.selectExpr(
                "doc_key AS new_key",
                "collected_at",
                f"spark_partition_id() % {_NUM_SALT_BUCKETS} AS salt",
            )
            .withWatermark("collected_at", f"{self.lateness_micros} microseconds")
            .dropna()
            .dropDuplicatesWithinWatermark(["new_key", "salt"])
            .dropDuplicatesWithinWatermark(["new_key"])
        )
        return validated.unionByName(
            new_keys.select("new_key"), allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, transaction: Transaction) -> None:
        self._report_state()
        event_time = unix_micros("collected_at")
        new_keys = batch.selectExpr("new_key AS doc_key").dropna()
        prev_max_time = lit(
            self.store.notes(transaction.commit.number - 1).get("reached")
        ).cast("long")
        on_time = batch.filter("doc_key IS NOT NULL")
        documents = (
            on_time.groupBy("doc_key")
            .agg(
                *(
                    first(name).alias(name)
                    for name in ("identifier", "text", "posted_at")
                )
            )
            .join(new_keys, "doc_key", "left_semi")
            .withColumns({"lang": lit(self.language), "text_sha256": sha2("text", 256)})
        )
        stale = on_time.filter(event_time <= prev_max_time - self.lateness_micros).join(
            new_keys, "doc_key", "left_anti"
        )
        rejected = batch.filter("reason IS NOT NULL").unionByName(
            stale.withColumn("reason", lit("out_of_order"))
        )
        with cached(batch):
            transaction.commit.notes["reached"] = batch.agg(
                greatest(F.max(event_time), prev_max_time)
            ).first()[0]
            transaction.write_all(
                results=self.annotate(documents),
                set_aside=rejected.drop("doc_key", "new_key"),
            )

    def results(self) -> DataFrame:
        """Return the results with ``status`` ``annotated``, plus undated and late rows with their reason as status."""
        rejected = self.set_aside().filter("reason IN ('undated', 'late')")
        rejected = rejected.selectExpr(
            "identifier",
            "sha2(text, 256) AS text_sha256",
            "posted_at",
            "reason AS status",
        )
        annotated = self.store.read("results").withColumn("status", lit("annotated"))
        return rejected.unionByName(annotated, allowMissingColumns=True)

    def set_aside(self) -> DataFrame:
        """Return the rejected rows with their ``reason``."""
        return self.store.read("set_aside")

    def state_sizes(self) -> DataFrame:
        """Return the number of post keys retained in and evicted from state for each completed ``batch``."""
        SharedPath(self.spark, f"{self.folder}/state_sizes").make_folder()
        return self.spark.read.json(
            f"{self.folder}/state_sizes",
            "batch long, n_remembered long, n_forgotten long",
        )

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        self._query = super().start(stream, **trigger)
        return self._query

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self._report_state()

    def _report_state(self) -> None:
        """Record state metrics. Spark only reports completed batches, so this runs in the next batch or at the end."""
        for progress in self._query.recentProgress if self._query else []:
            if not progress.numInputRows or progress.batchId <= self._last_reported:
                continue
            state, self._last_reported = progress.stateOperators[0], progress.batchId
            sizes = {
                "batch": progress.batchId,
                "n_remembered": state.numRowsTotal,
                "n_forgotten": state.numRowsRemoved,
            }
            metrics_path = SharedPath(
                self.spark, f"{self.folder}/state_sizes/{progress.batchId}.json"
            )
            metrics_path.publish(json.dumps(sizes).encode())
            log.info(
                "After batch %(batch)d, %(n_remembered)d posts are remembered; it forgot %(n_forgotten)d",
                sizes,
            )
