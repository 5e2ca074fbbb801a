"""Lexicon-based sentiment scoring with negation handling (based on Hutto and Gilbert, 2014)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, when

from wordmill.operators.segment import segment_words
from wordmill.runtime.joins import lookup_words
from wordmill.sources.resources import Resources

NEGATION_WINDOW = 3


def sentiment_label(score: Column) -> Column:
    return when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def with_polarity(words: DataFrame, resources: Resources) -> DataFrame:
    """Add each word's lowercase ``form`` and look up its ``polarity`` and ``is_negator`` (null if unmatched)."""
    polarities = resources.table("polarity").selectExpr(
        "lang", "form", "score AS polarity"
    )
    negators = resources.cues("negator").withColumn("is_negator", lit(True))
    cues = (
        polarities.unionByName(negators, allowMissingColumns=True)
        .groupBy("lang", "form")
        .agg(
            F.max("polarity").alias("polarity"), F.max("is_negator").alias("is_negator")
        )
    )
    return lookup_words(words.withColumn("form", lower("word")), cues, ["lang", "form"])


def with_negation(words: DataFrame) -> DataFrame:
    """Add ``negated`` (true for up to three words after a negator in the same sentence) and the resulting ``score``.

    Distance is measured by ``word_num``, so words that are neither polar nor negators can be filtered out first.
    """
    preceding_words = (
        Window.partitionBy("doc_key", "sentence_num")
        .orderBy("word_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_negator = F.max(expr("if(is_negator, word_num, NULL)")).over(preceding_words)
    negated = coalesce(col("word_num") - last_negator <= NEGATION_WINDOW, lit(False))
    return words.withColumn("negated", negated).withColumn(
        "score", expr("coalesce(if(negated, -polarity, polarity), 0)")
    )


def score_documents(documents: DataFrame, resources: Resources) -> DataFrame:
    """Return one row per document, dropping ``text`` and adding ``n_positive, n_negative, score, label``."""
    words = with_polarity(
        segment_words(documents, resources, keep_empty=True), resources
    )
    # Also keep each document's first row, so documents without polar words still appear in the output.
    relevant = words.filter("polarity != 0 OR is_negator OR coalesce(token_num, 1) = 1")
    return _aggregate_scores(
        relevant, *(column for column in documents.columns if column != "text")
    )


def score_stored_words(
    words: DataFrame, documents: DataFrame, resources: Resources
) -> DataFrame:
    """Like :func:`score_documents`, but for already tokenized documents, keyed by ``doc_key`` and ``identifier``.

    Document text is not read, and the only words shuffled are polar words and negators.
    """
    key_cols = ["doc_key", "identifier"]
    enriched = with_polarity(
        words.select(*key_cols, "lang", "sentence_num", "word_num", "word"), resources
    )
    relevant = enriched.filter("polarity != 0 OR is_negator")
    with_all_documents = relevant.unionByName(
        documents.select(*key_cols), allowMissingColumns=True
    )
    return _aggregate_scores(with_all_documents.repartition("doc_key"), *key_cols)


def _aggregate_scores(words: DataFrame, *group_cols: str) -> DataFrame:
    totals = (
        with_negation(words)
        .groupBy(*group_cols)
        .agg(
            expr("count_if(score > 0) AS n_positive"),
            expr("count_if(score < 0) AS n_negative"),
            F.sum("score").alias("score"),
        )
    )
    return totals.withColumn("label", sentiment_label(col("score")))
