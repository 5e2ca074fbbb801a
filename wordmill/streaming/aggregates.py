"""Stateful streaming aggregations that maintain running counts and totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unix_micros,
    when,
    window,
)

from wordmill.functions.keys import utc_date
from wordmill.operators.documents import drop_null_text, is_too_long, rejection_reason
from wordmill.operators.nested import explode_counted_mentions
from wordmill.operators.sentiment import score_documents
from wordmill.runtime.session import cached
from wordmill.sources.commits import Transaction
from wordmill.sources.resources import Resources
from wordmill.streaming.job import StreamJob


class DocumentRegistry(StreamJob):
    """Track when and how often each distinct document was collected. Expects ``identifier, text, collected_at``.

    Text is hashed before aggregation, so the raw text is never shuffled or kept in the state store.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            drop_null_text(stream)
            .filter(rejection_reason().isNull())
            .groupBy("identifier", sha2("text", 256).alias("text_sha256"))
            .agg(
                expr("max(bigint(length(text))) AS n_chars"),
                count("*").alias("n_deliveries"),
                F.min("collected_at").alias("first_collected"),
                F.max("collected_at").alias("last_collected"),
            )
        )

    def write_batch(self, batch: DataFrame, transaction: Transaction) -> None:
        transaction.write("register", batch)

    def results(self) -> DataFrame:
        return self.store.latest("register", ["identifier", "text_sha256"])


class DailyEntityCounts(StreamJob):
    """Count mentions and documents per entity and posting date. Expects parsed documents ordered by ``parsed_at``.

    Lateness is computed from each document's own timestamps, so the result does not depend on batch boundaries.
    A document that is on time by that rule is never behind the watermark, which is only used to evict the
    state of closed daily windows.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, folder)
        self.lateness_micros = allowed_lateness // timedelta(microseconds=1)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = (
            unix_micros("parsed_at") - unix_micros("posted_at") > self.lateness_micros
        )
        validated = stream.withColumn(
            "reason", when(isnull("posted_at"), "undated").when(is_late, "too_late")
        )
        on_time = validated.filter("reason IS NULL").withWatermark(
            "posted_at", f"{self.lateness_micros} microseconds"
        )
        counts = (
            explode_counted_mentions(on_time)
            .groupBy(window("posted_at", "1 day"), "type", "entity")
            .agg(
                count("*").alias("n_mentions"),
                count_if("is_first").alias("n_documents"),
            )
            .select(
                utc_date("window.start").alias("posted_day"),
                "type",
                "entity",
                "n_mentions",
                "n_documents",
            )
        )
        rejected = validated.filter("reason IS NOT NULL").select("doc_id", "reason")
        return counts.unionByName(rejected, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, transaction: Transaction) -> None:
        with cached(batch):
            transaction.write_all(
                counts=batch.filter("reason IS NULL").drop("doc_id", "reason"),
                set_aside=batch.filter("reason IS NOT NULL").select("doc_id", "reason"),
            )

    def results(self) -> DataFrame:
        return self.store.latest("counts", ["posted_day", "type", "entity"])

    def set_aside(self) -> DataFrame:
        return self.store.read("set_aside")


class AccountSentiment(StreamJob):
    """Aggregate sentiment per account over the latest version of each post.

    Expects ``post_id, collected_at, message, account_id``. The state holds the latest row per post, and partial
    aggregation drops older rows before the shuffle. Each batch scores only the posts it contains and upserts their
    ``doc_key, account_id, score``, replacing their earlier contribution to the totals.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        resources: Resources,
        language: str = "en",
    ):
        super().__init__(spark, folder)
        self.resources = resources
        self.language = language

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = F.max(struct("collected_at", "message", "account_id")).alias("current")
        return (
            stream.filter("post_id IS NOT NULL")
            .groupBy("post_id")
            .agg(latest)
            .select("post_id", "current.*")
        )

    def write_batch(self, batch: DataFrame, transaction: Transaction) -> None:
        is_eligible = isnotnull("account_id") & ~is_too_long(col("message"))
        documents = batch.select(
            col("post_id").alias("doc_key"),
            when(is_eligible, col("account_id")).alias("account_id"),
            lit(self.language).alias("lang"),
            when(is_eligible, col("message")).otherwise("").alias("text"),
        )
        transaction.write(
            "posts",
            score_documents(documents, self.resources).select(
                "doc_key", "account_id", "score"
            ),
        )

    def results(self) -> DataFrame:
        posts = self.store.latest("posts", ["doc_key"]).filter("account_id IS NOT NULL")
        return posts.groupBy("account_id").agg(
            count("*").alias("n_posts"),
            expr("count_if(score > 0) AS n_positive"),
            expr("count_if(score < 0) AS n_negative"),
            F.sum("score").alias("total_score"),
        )
