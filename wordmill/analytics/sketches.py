"""Corpus statistics computed with bounded-size sketches to avoid shuffling full word or phrase lists."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wordmill.functions.arrays import ngrams
from wordmill.functions.text import (
    split_words,
    starts_with_category,
    strip_leading_space,
)
from wordmill.operators.segment import split_sentence_chunks
from wordmill.sources.resources import Resources

# 2^14 HyperLogLog registers: about 8 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks m items has a maximum error of 3.5 / m of the total count.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task frequent-items sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def _build_hll_sketch(value: Column) -> Column:
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(value), _REGISTER_BITS)


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Count words and estimate distinct lowercased words per language, plus an ``overall`` row labelled ``all``."""
    summaries = (
        documents.select("lang", explode(split_words(col("text"))).alias("word"))
        .groupBy("lang")
        .agg(
            count("*").alias("n_words"),
            _build_hll_sketch(lower("word")).alias("sketch"),
        )
    )
    per_language = summaries.selectExpr(
        "lang",
        "false AS overall",
        "n_words",
        "hll_sketch_estimate(sketch) AS n_distinct",
    )
    overall = summaries.selectExpr(
        "'all' AS lang",
        "true AS overall",
        "coalesce(sum(n_words), 0) AS n_words",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct",
    )
    return per_language.unionByName(overall)


def extract_trigrams(documents: DataFrame, resources: Resources) -> DataFrame:
    """Return a lowercased ``phrase`` for each within-sentence trigram whose words all start with a letter."""
    chunks = split_sentence_chunks(documents, resources, context=(2, 0))
    sentence_context = expr(
        "slice(context, context_start - int(least(words_before, 2)) + 1, size(context))"
    )
    column_names = ("first", "second", "third")
    word_cols = [strip_leading_space(col(name)).alias(name) for name in column_names]
    token_arrays = chunks.select(sentence_context.alias("pieces"))
    trigrams = token_arrays.select(inline(ngrams(col("pieces"), *column_names))).select(
        *word_cols
    )
    for name in column_names:
        trigrams = trigrams.filter(starts_with_category(col(name), "L"))
    return trigrams.select(lower(concat_ws(" ", *column_names)).alias("phrase"))


def find_frequent_phrases(phrases: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return every ``phrase`` that accounts for at least ``min_share`` of the rows, and none below half that share.

    The error in ``n_estimate`` is at most ``min_share / 4`` of the total row count; ``n_total`` is exact.
    """
    max_error = min_share / 4
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(2 / min_share)
    # Both merges use groupBy: a global aggregation would fail on the empty state of tasks with no rows.
    return (
        phrases.withColumn("merge_group", pmod(spark_partition_id(), _MERGE_GROUPS))
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
        )
        .groupBy(col("merge_group") < _MERGE_GROUPS)
        .agg(
            F.sum("n").alias("n_total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (phrase, n_estimate)",
            "n_total",
        )
        .filter(col("n_estimate") >= col("n_total") * (min_share - max_error))
    )


def compute_sentence_length_percentiles(
    documents: DataFrame,
    resources: Resources,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute the sentence length in words at each percentile ``pct``, per language.

    Percentiles come from a histogram of lengths. Even a large corpus has few distinct lengths, so the histogram
    is as compact as a quantile sketch and gives exact results.
    """
    histogram = (
        split_sentence_chunks(documents, resources)
        .groupBy("doc_key", "sentence_num", "lang")
        .agg(expr("sum(size(pieces)) AS n_words"))
        .groupBy("lang", "n_words")
        .count()
    )
    window = Window.partitionBy("lang")
    cumulative = histogram.withColumns(
        {
            "n_sentences": F.sum("count").over(window),
            "n_up_to": F.sum("count").over(window.orderBy("n_words")),
        }
    )
    return (
        cumulative.withColumn(
            "pct", explode(lit(list(percentiles)).cast("array<long>"))
        )
        .filter("n_up_to * 100 >= pct * n_sentences")
        .groupBy("lang", "pct", "n_sentences")
        .agg(F.min("n_words").alias("n_words"))
    )


def daily_entity_summaries(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions by ``type`` and ``posted_day`` into exact ``n_mentions`` and an HLL ``sketch`` of entities."""
    return mentions.groupBy("type", "posted_day").agg(
        count("*").alias("n_mentions"), _build_hll_sketch(col("entity")).alias("sketch")
    )


def compute_rolling_entity_counts(summaries: DataFrame, n_days: int = 28) -> DataFrame:
    """Count mentions and estimate distinct entities over the ``n_days`` window ending on each summarised day.

    Summaries written by different runs for the same day are merged.
    """
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(n_days - 1))))
        .groupBy("type", date_add("posted_day", "age").alias("posted_day"))
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_entities"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )
