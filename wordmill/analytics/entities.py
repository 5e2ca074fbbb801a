"""Named entity analytics: rankings, weekly trends and gazetteer linking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    mode,
    trunc,
    unix_date,
)

from wordmill.functions.keys import utc_date
from wordmill.operators.entities import NAME_TYPES
from wordmill.operators.nested import explode_counted_mentions, explode_mentions
from wordmill.operators.ranking import top_per_group
from wordmill.runtime.joins import lookup

BASELINE_WEEKS = 4


def rank_top_entities(docs: DataFrame, limit: int = 50) -> DataFrame:
    """Return each type's top entities by document count, ignoring case, with their most frequent ``spelling``."""
    counts = (
        explode_counted_mentions(docs)
        .groupBy("type", "entity")
        .agg(
            mode("text", deterministic=True).alias("spelling"),
            count("*").alias("n_mentions"),
            count_if("is_first").alias("n_documents"),
            count_distinct("account_id").alias("n_accounts"),
        )
    )
    ranked = top_per_group(
        counts, ["type"], [desc("n_documents"), desc("n_mentions"), "entity"], limit
    )
    return ranked.select(
        "type",
        "rank_num",
        "entity",
        "spelling",
        "n_mentions",
        "n_documents",
        "n_accounts",
    )


def compute_weekly_trends(
    docs: DataFrame, min_documents: int = 3, min_ratio: int = 3
) -> DataFrame:
    """Count documents per entity and week, flagging spikes over the previous four weeks' mean as ``is_burst``."""
    counts = (
        explode_counted_mentions(docs.filter("posted_at IS NOT NULL"), NAME_TYPES)
        .groupBy(
            "type", "entity", trunc(utc_date("posted_at"), "week").alias("week_start")
        )
        .agg(count_if("is_first").alias("n_documents"))
    )
    baseline_window = (
        Window.partitionBy("type", "entity")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    baseline = (
        coalesce(F.sum("n_documents").over(baseline_window), lit(0)) / BASELINE_WEEKS
    )
    return counts.withColumn("baseline", baseline).withColumn(
        "is_burst",
        col("n_documents") >= greatest(lit(min_documents), min_ratio * col("baseline")),
    )


def link_entities(docs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Link each name mention to a gazetteer ``entity_id`` by case-insensitive exact match on the phrase.

    Prefer an entity that is mentioned unambiguously elsewhere in the document, so a surname resolves to the
    same entity as the full name. Break ties by matching entity type, then highest priority, then lowest ID.
    """
    ranked_ids = "sort_array(collect_set(struct(entity_type != type, ~priority, entity_id))).entity_id"
    candidates = (
        gazetteer.withColumn("type", explode(lit(list(NAME_TYPES))))
        .groupBy(lower("phrase").alias("entity"), "type")
        .agg(expr(f"array_distinct({ranked_ids}) AS ids"))
    )
    join_keys = ["entity", "type"]
    unambiguous = candidates.filter("size(ids) = 1").selectExpr(
        *join_keys, "ids[0] AS only_id"
    )
    mentions = lookup(
        explode_mentions(docs, NAME_TYPES), unambiguous, join_keys, salt_by=["doc_id"]
    )
    # Each window partition holds one input row's mentions. Join candidate lists afterwards to avoid shuffling them.
    with_context = mentions.withColumn(
        "anchored", collect_set("only_id").over(Window.partitionBy("doc_id"))
    )
    return lookup(with_context, candidates, join_keys, salt_by=["doc_id"]).selectExpr(
        "identifier",
        "bigint(start_char) AS start_char",
        "text",
        "type",
        "bigint(coalesce(array_size(ids), 0)) AS n_candidates",
        "coalesce(only_id, get(array_intersect(ids, anchored), 0), ids[0]) AS entity_id",
    )
