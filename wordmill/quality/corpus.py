"""Data quality checks for source tables and row count reconciliation for runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    length,
    lit,
    lower,
    sha2,
    unhex,
)

from wordmill.functions.keys import word_id
from wordmill.functions.text import is_blank, split_words, starts_with_category
from wordmill.operators.documents import (
    UNDETERMINED_LANGUAGE,
    clean_documents,
    is_too_long,
)
from wordmill.operators.ranking import top_per_group
from wordmill.runtime.joins import lookup, partition_by


def audit_corpus(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Profile ``identifier, text, lang`` rows per declared language: null IDs, invalid texts, edited IDs and sizes.

    Text lengths and hashes are computed map-side. Counts are then rolled up from text to identifier to
    language, so the source is scanned once and no text is shuffled.
    """
    text = col("text")
    count_conditions = {
        "n_rows": lit(True),
        "n_null_id": isnull("identifier"),
        "n_null_text": text.isNull(),
        "n_blank": is_blank(text),
        "n_too_long": is_too_long(text),
    }
    sums = [F.sum(name).alias(name) for name in count_conditions]
    max_chars = F.max("max_chars").alias("max_chars")
    lang = coalesce(lower("lang"), lit(UNDETERMINED_LANGUAGE)).alias("lang")
    language_stats = (
        rows.withColumn("max_chars", length(text).cast("long"))
        .groupBy(lang, "identifier", unhex(sha2(text, 256)).alias("digest"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            max_chars
        )
        .groupBy("lang", "identifier")
        .agg(*sums, count("digest").alias("n_texts"), max_chars)
        .groupBy("lang")
        .agg(
            *sums,
            expr("count_if(identifier IS NOT NULL AND n_texts > 1) AS n_edited_ids"),
            max_chars
        )
    )
    lexicon_languages = (
        lexicon.select("lang").distinct().withColumn("has_lexicon", lit(True))
    )
    return language_stats.join(lexicon_languages, "lang", "left").fillna(
        {"has_lexicon": False}
    )


def run_counts(
    rows: DataFrame, annotate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row reconciling source and output row counts. ``annotate`` must preserve ``doc_key``."""
    documents = clean_documents(rows)
    stage_counts = [
        rows.selectExpr(
            "count(*) AS rows_read",
            "count_if(text IS NULL) AS null_text",
            "count_if(text IS NOT NULL AND reason = 'null_id') AS null_id",
            "count_if(reason = 'too_long') AS too_long",
            "count_if(text IS NOT NULL AND reason IS NULL) AS usable",
        ),
        documents.selectExpr("count(*) AS n_documents"),
        annotate(documents).selectExpr(
            "count(DISTINCT doc_key) AS with_result", "count(*) AS rows_written"
        ),
    ]
    all_counts = (
        stage_counts[0]
        .unionByName(stage_counts[1], True)
        .unionByName(stage_counts[2], True)
    )
    return all_counts.agg(
        *(F.sum(name).alias(name) for name in all_counts.columns)
    ).selectExpr(
        "rows_read",
        "null_text",
        "null_id",
        "too_long",
        "usable - n_documents AS repeated",
        "n_documents",
        "n_documents - with_result AS without_result",
        "rows_written",
    )


def find_word_id_collisions(words: DataFrame) -> DataFrame:
    """Return word IDs that collide because multiple documents share an identifier."""
    return (
        words.groupBy("identifier", "sentence_num", "word_num")
        .agg(count("*").alias("n_documents"), count_distinct("word").alias("n_forms"))
        .filter("n_documents > 1")
        .select(word_id().alias("word_id"), "identifier", "n_documents", "n_forms")
    )


def find_lexicon_gaps(
    documents: DataFrame, lexicon: DataFrame, limit: int = 200
) -> DataFrame:
    """Return the top out-of-vocabulary words by document frequency for each language in the lexicon.

    Per-document word counts are computed within each partition, and only distinct forms are joined to the lexicon.
    """
    supported_docs = lookup(
        documents,
        lexicon.select("lang").distinct(),
        ["lang"],
        "left_semi",
        salt_by=["doc_key"],
    )
    oov_words = (
        partition_by(supported_docs, "doc_key")
        .select("doc_key", "lang", explode(split_words(col("text"))).alias("word"))
        .filter(starts_with_category(col("word"), "L"))
        .groupBy("lang", lower("word").alias("form"))
        .agg(
            count_distinct("doc_key").alias("n_documents"), count("*").alias("n_words")
        )
        .join(lexicon, ["lang", "form"], "left_anti")
    )
    top_words = top_per_group(
        oov_words, ["lang"], [desc("n_documents"), desc("n_words"), "form"], limit
    )
    return top_words.select("lang", "rank_num", "form", "n_documents", "n_words")
