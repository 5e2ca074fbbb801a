"""End-to-end model evaluation on raw text: rebuild passages from a treebank and compare by character span."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    first,
    lit,
    min_by,
    sort_array,
    struct,
)

from wordmill.learning.retokenize import detokenize
from wordmill.learning.spans import extract_bio_spans


def build_passage_documents(treebank: DataFrame) -> DataFrame:
    """Build one document per passage, with ``passage_id`` as ``doc_key`` and the language of its first sentence."""
    sentences = sort_array(
        collect_list(struct("sentence_id", detokenize(col("words")).alias("text")))
    )
    return treebank.groupBy(
        col("passage_id").alias("doc_key"), expr("string(passage_id) AS identifier")
    ).agg(
        min_by("lang", "sentence_id").alias("lang"),
        concat_ws("", sentences.text).alias("text"),
    )


def gold_words_with_offsets(treebank: DataFrame) -> DataFrame:
    """Return gold words in the format of predicted words, with offsets into :func:`build_passage_documents` text."""
    words = treebank.selectExpr(
        "passage_id AS doc_key",
        "sentence_id AS sentence_num",
        "lang",
        "posexplode(words) AS (index, labelled)",
    ).selectExpr(
        "doc_key", "sentence_num", "lang", "index + 1L AS word_num", "labelled.*"
    )
    doc_window = Window.partitionBy("doc_key").orderBy("sentence_num", "word_num")
    end_char = F.sum(expr("length(form) + int(space_after)")).over(doc_window) - col(
        "space_after"
    ).cast("int")
    words_with_offsets = words.withColumns(
        {"end_char": end_char, "lang": first("lang").over(doc_window)}
    )
    return words_with_offsets.withColumn("start_char", expr("end_char - length(form)"))


def compute_span_scores(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute ``precision, recall, f1`` per ``lang`` and ``measure`` (sentences, tags, arcs and mentions)."""
    return compute_match_scores(
        _extract_scoring_items(predicted),
        _extract_scoring_items(gold),
        ["lang", "measure"],
    )


def compute_match_scores(
    predicted: DataFrame, gold: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``precision, recall, f1`` of distinct predicted rows against gold rows, grouped by ``group_cols``."""
    combined = predicted.withColumn("is_gold", lit(False)).union(
        gold.withColumn("is_gold", lit(True))
    )
    items = combined.groupBy(combined.drop("is_gold").columns).agg(
        expr("bool_or(NOT is_gold) AS found"), expr("bool_or(is_gold) AS wanted")
    )
    return items.groupBy(*group_cols).agg(
        expr("try_divide(count_if(found AND wanted), count_if(found)) AS precision"),
        expr("try_divide(count_if(found AND wanted), count_if(wanted)) AS recall"),
        expr(
            "2 * count_if(found AND wanted) / (count_if(found) + count_if(wanted)) AS f1"
        ),
    )


def _extract_scoring_items(words: DataFrame) -> DataFrame:
    """Encode each measure's items as string keys that, within a document, are equal only for matching items."""
    sentence_key = ["doc_key", "sentence_num"]
    heads = words.selectExpr(
        *sentence_key, "word_num AS head", "start_char AS head_start"
    )
    arcs = words.withColumn("head", expr("if(head = 0, word_num, head)")).join(
        heads, [*sentence_key, "head"]
    )
    bounds = (
        F.min("start_char").alias("start_char"),
        F.max("end_char").alias("end_char"),
    )
    measures = {
        "sentences": (words.filter("word_num = 1"), ["start_char"]),
        "tags": (words, ["start_char", "end_char", "upos"]),
        "arcs": (arcs, ["start_char", "end_char", "head_start", "deprel"]),
        "mentions": (
            extract_bio_spans(
                words, "entity_tag", first("lang").alias("lang"), *bounds
            ),
            ["start_char", "end_char", "type"],
        ),
    }
    item_dfs = (
        df.select(
            "doc_key",
            "lang",
            lit(measure).alias("measure"),
            concat_ws(" ", *key_cols).alias("item"),
        )
        for measure, (df, key_cols) in measures.items()
    )
    return reduce(DataFrame.union, item_dfs)
