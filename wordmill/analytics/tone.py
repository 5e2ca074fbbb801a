"""Sentiment aggregated by entity and by account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, struct, trunc

from wordmill.functions.keys import utc_date
from wordmill.operators.documents import is_too_long
from wordmill.operators.entities import NAME_TYPES, mark_candidates, select_mentions
from wordmill.operators.sentiment import score_documents, with_negation, with_polarity
from wordmill.sources.resources import Resources


def _sentiment_aggregates() -> list[Column]:
    return [
        expr("count_if(score > 0) AS n_positive"),
        expr("count_if(score < 0) AS n_negative"),
        avg("score").alias("mean_score"),
    ]


def compute_entity_sentiment(documents: DataFrame, resources: Resources) -> DataFrame:
    """Aggregate sentence sentiment for each person, organisation and place mentioned, in one pass over the words."""
    words = mark_candidates(documents, resources, in_sentences=True)
    words = words.withColumn("word", expr("if(attempt = 0, word, NULL)"))
    relevant_words = with_polarity(words, resources).filter(
        "type IS NOT NULL OR polarity != 0 OR is_negator"
    )
    sentence_score = F.sum("score").over(Window.partitionBy("doc_key", "sentence_num"))
    return (
        select_mentions(
            with_negation(relevant_words).withColumn("score", sentence_score),
            "sentence_num",
            "score",
        )
        .filter(col("type").isin(*NAME_TYPES))
        .select("doc_key", "sentence_num", "score", "type", "text")
        .distinct()
        .groupBy("type", "text")
        .agg(count("*").alias("n_sentences"), *_sentiment_aggregates())
    )


def compute_monthly_account_sentiment(
    posts: DataFrame, resources: Resources, language: str = "en"
) -> DataFrame:
    """Aggregate sentiment per account and month, with total likes for positive and negative posts.

    Posts are deduplicated to the latest record by ``collected_at``. The account, month and likes columns are
    carried through scoring to avoid a join back to the source.
    """
    latest_record = F.max(
        struct("collected_at", "message", "likes", "account_id", "posted_at")
    ).alias("latest")
    documents = (
        posts.filter("post_id IS NOT NULL")
        .groupBy(col("post_id").alias("doc_key"))
        .agg(latest_record)
        .select("doc_key", "latest.*")
        .filter(
            expr("account_id IS NOT NULL AND posted_at IS NOT NULL")
            & ~is_too_long(col("message"))
        )
        .select(
            "doc_key",
            "account_id",
            trunc(utc_date("posted_at"), "month").alias("month_start"),
            expr("coalesce(likes, 0) AS likes"),
            lit(language).alias("lang"),
            col("message").alias("text"),
        )
    )
    return (
        score_documents(documents, resources)
        .groupBy("account_id", "month_start")
        .agg(
            count("*").alias("n_posts"),
            *_sentiment_aggregates(),
            expr("sum(if(score > 0, likes, 0)) AS positive_likes"),
            expr("sum(if(score < 0, likes, 0)) AS negative_likes"),
        )
    )
