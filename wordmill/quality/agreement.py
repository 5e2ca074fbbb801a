"""Inter-annotator agreement between the nested (sentence-level) and flat (token-level) annotators.

The annotators tokenize differently, so words are matched by character offsets. Both sides are unioned and
counted per span. The number of matching pairs is the product of those counts, which avoids a pairwise join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    inline,
)

from wordmill.operators import flat, nested
from wordmill.runtime.joins import lookup, partition_by
from wordmill.runtime.storage import materialize

_SPAN_COLUMNS = ("doc_id", "start_char", "end_char")
UNMATCHED = "NONE"

# Spans are compared within sections of this many characters to spread very large documents across tasks.
_SWEEP_CHARS = 100_000


def _filter_shared_documents(
    df: DataFrame, docs: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Keep rows for documents that both annotators processed, by anti-joining the few IDs found on only one side."""
    doc_ids = docs.select("doc_id").unionByName(tokens.select("doc_id").distinct())
    unmatched_ids = materialize(
        doc_ids.groupBy("doc_id").count().filter("count = 1").select("doc_id"),
        "one-sided",
    )
    return lookup(df, unmatched_ids, ["doc_id"], "left_anti", salt_by=["start_char"])


def tag_confusion(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build the confusion matrix of ``nested_upos`` and ``flat_upos``, using ``NONE`` where one side lacks a span."""
    nested_words = nested.explode_words(docs).selectExpr(
        *_SPAN_COLUMNS, "upos AS nested_upos"
    )
    flat_words = tokens.selectExpr(
        "doc_id",
        "start_char",
        "bigint(start_char) + length(form) AS end_char",
        "struct(token_index, upos) AS token",
    )
    spans = (
        _filter_shared_documents(
            nested_words.unionByName(flat_words, allowMissingColumns=True), docs, tokens
        )
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            collect_list("nested_upos").alias("nested"),
            collect_set("token").upos.alias("flat"),
        )
    )
    combinations = spans.groupBy("nested", "flat").count()
    for side in ("nested", "flat"):
        tags_expr = (
            f"if(size({side}) = 0, array('{UNMATCHED}'), array_distinct({side}))"
        )
        count_expr = f"tag -> struct(tag AS {side}_upos, size({side}) - size(array_remove({side}, tag)) AS n_{side})"
        combinations = combinations.selectExpr(
            "*", f"inline(transform({tags_expr}, {count_expr}))"
        )
    return combinations.groupBy("nested_upos", "flat_upos").agg(
        expr("sum(count * greatest(n_nested, 1) * greatest(n_flat, 1)) AS n_words")
    )


def head_agreement(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute head and relation agreement for words with matching spans, per language and nested relation."""
    arc_columns = [*_SPAN_COLUMNS, "head.start_char AS head_start", "relation"]
    nested_arcs = (
        nested.explode_arcs(docs)
        .selectExpr(*arc_columns, "lang", "false AS is_flat")
        .dropna(subset=list(_SPAN_COLUMNS))
    )
    flat_arcs = flat.resolve_heads(tokens).selectExpr(*arc_columns, "true AS is_flat")

    def count_matching_flat_arcs(*columns: str) -> Column:
        return count_if("is_flat").over(Window.partitionBy(*_SPAN_COLUMNS, *columns))

    # Apply the windows from the finest partition key to the coarsest so that all three share one sort.
    arcs_with_counts = (
        nested_arcs.unionByName(flat_arcs, allowMissingColumns=True)
        .transform(partition_by, *_SPAN_COLUMNS)
        .withColumn("same_arc", count_matching_flat_arcs("head_start", "relation"))
        .withColumn("same_head", count_matching_flat_arcs("head_start"))
        .withColumn("same_span", count_matching_flat_arcs())
    )
    return (
        arcs_with_counts.filter("NOT is_flat AND same_span > 0")
        .groupBy("lang", "relation")
        .agg(
            F.sum("same_span").alias("n_pairs"),
            expr("sum(if(head_start IS NULL, 0, same_head)) AS n_same_head"),
            expr("sum(if(head_start IS NULL, 0, same_arc)) AS n_same_arc"),
        )
        .withColumn("head_agreement", expr("n_same_head / n_pairs"))
    )


def entity_agreement(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count the nested mentions that exactly match or only overlap a flat mention, per entity type.

    Overlaps are detected with a sweep line over each text section, ordering flat spans by start offset and nested
    spans by end offset. A nested span overlaps if the running maximum of flat end offsets exceeds its start.
    """
    nested_spans = docs.select("doc_id", inline("entities")).selectExpr(
        *_SPAN_COLUMNS, "entity_type AS type"
    )
    flat_spans = (
        flat.assemble_mentions(tokens)
        .filter("type IS NOT NULL")
        .selectExpr(*_SPAN_COLUMNS, "type", "1 AS flat")
    )
    spans = (
        _filter_shared_documents(
            nested_spans.unionByName(flat_spans, allowMissingColumns=True), docs, tokens
        )
        .groupBy(*_SPAN_COLUMNS, "type")
        .agg(expr("count_if(flat IS NULL) AS n_nested"), count("flat").alias("n_flat"))
    )
    section_expr = f"explode(sequence(start_char div {_SWEEP_CHARS}, greatest(start_char, end_char) div {_SWEEP_CHARS}))"
    sweep_window = (
        Window.partitionBy("doc_id", "type", "section")
        .orderBy(expr("if(n_flat > 0, start_char, end_char)"), "n_flat")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spans.withColumn("section", expr(section_expr))
        .withColumn(
            "reach",
            F.max(
                expr("if(n_flat > 0 AND end_char > start_char, end_char, NULL)")
            ).over(sweep_window),
        )
        .groupBy(*spans.columns)
        .agg(F.max("reach").alias("reach"))
        .groupBy("type")
        .agg(
            F.sum("n_nested").alias("n_nested"),
            F.sum("n_flat").alias("n_flat"),
            expr("sum(if(n_flat > 0, n_nested, 0)) AS n_exact"),
            expr(
                "sum(if(n_flat = 0 AND reach > start_char, n_nested, 0)) AS n_overlap"
            ),
        )
        .withColumn("f1", expr("2 * n_exact / (n_nested + n_flat)"))
    )
