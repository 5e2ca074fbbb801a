"""Morphological feature extraction and distribution statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from wordmill.functions.features import parse_feature_items, feature_value
from wordmill.functions.keys import word_id
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize
from wordmill.schemas import FEATURES


def explode_features(words: DataFrame) -> DataFrame:
    """Explode all features into one row per word, feature and distinct value; ``Int,Rel`` yields two rows."""
    items = words.select(
        word_id().alias("word_id"),
        explode(parse_feature_items(col("feats"))).alias("item"),
    )
    parsed = items.selectExpr(
        "word_id",
        "substring_index(item, '=', 1) AS feature",
        "split(substr(item, instr(item, '=') + 1), ',') AS values",
    )
    return (
        parsed.selectExpr(
            "word_id",
            "feature",
            "values",
            "posexplode_outer(values) AS (index, feature_value)",
        )
        .filter(
            "feature_value != '' AND array_position(values, feature_value) = index + 1"
        )
        .selectExpr("word_id", "feature", "feature_value", "index + 1L AS value_num")
    )


def compute_morphology_profile(words: DataFrame) -> DataFrame:
    """Compute each feature value's ``share`` and each feature's ``coverage`` per language and POS tag.

    Feature strings have low cardinality, so words are aggregated first to avoid parsing a string for every word.
    """
    bundles = materialize(
        words.groupBy("lang", "upos", "feats").count(), "feature-bundles"
    )
    feature_structs = [
        struct(
            lit(feature).alias("feature"),
            feature_value(col("feats"), feature).alias("feature_value"),
        )
        for feature in FEATURES
    ]
    counts = (
        bundles.select("lang", "upos", "count", inline(array(*feature_structs)))
        .filter("feature_value IS NOT NULL")
        .groupBy("lang", "upos", "feature", "feature_value")
        .agg(F.sum("count").alias("n_words"))
    )
    feature_totals = counts.groupBy("lang", "upos", "feature").agg(
        F.sum("n_words").alias("n_with_feature")
    )
    pos_totals = bundles.groupBy("lang", "upos").agg(F.sum("count").alias("n_in_class"))
    joined = lookup(
        counts, feature_totals, ["lang", "upos", "feature"], salt_by=["feature_value"]
    )
    return lookup(
        joined, pos_totals, ["lang", "upos"], salt_by=["feature_value"]
    ).selectExpr(
        *counts.columns,
        "n_words / n_with_feature AS share",
        "n_with_feature / n_in_class AS coverage"
    )
