"""Named entity and sentiment analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from wordmill.analytics import entities, networks, relations, sketches, tone
from wordmill.functions.keys import utc_date
from wordmill.operators.nested import explode_mentions
from wordmill.queries import inputs
from wordmill.sources.catalog import Namespace
from wordmill.sources.resources import Resources
from wordmill.sources.tables import read_table

_DEPENDENCY_FIELDS = ("lemma", "head", "deprel", "start_char", "end_char")


def _load_sentence_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.extract_sentence_names(
        inputs.parsed_docs(spark, data_dir, "start_char", "end_char")
    )


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most widely mentioned entities of each type."""
    return entities.rank_top_entities(inputs.parsed_docs(spark, data_dir))


def entity_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mention trends for each entity and flag spikes."""
    return entities.compute_weekly_trends(inputs.parsed_docs(spark, data_dir))


def link_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each entity name to its gazetteer entry."""
    return entities.link_entities(
        inputs.parsed_docs(spark, data_dir),
        Resources(spark, data_dir).table("gazetteer"),
    )


def entity_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the verbs associated with each person and organisation."""
    return relations.count_entity_roles(
        inputs.parsed_docs(spark, data_dir, "upos", *_DEPENDENCY_FIELDS)
    )


def entity_dependency_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dependency path between each pair of entities in a sentence."""
    return relations.find_dependency_paths(
        inputs.parsed_docs(spark, data_dir, *_DEPENDENCY_FIELDS)
    )


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentence-level entity co-occurrence graph."""
    return networks.count_cooccurrences(_load_sentence_entities(spark, data_dir))


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank in the co-occurrence graph."""
    return networks.pagerank(entity_cooccurrence(spark, data_dir))


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's connected component in the co-occurrence graph."""
    return networks.components(_load_sentence_entities(spark, data_dir))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entities per type over a trailing four-week window, using stored daily summaries."""
    dated_docs = inputs.parsed_docs(spark, data_dir).filter("posted_at IS NOT NULL")
    mentions = explode_mentions(dated_docs).withColumn(
        "posted_day", utc_date("posted_at")
    )
    target = Namespace.scratch(spark)
    table = "daily_entity_summaries"
    target.write(sketches.daily_entity_summaries(mentions), table)
    return sketches.compute_rolling_entity_counts(target.read(table))


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment for each person, organisation and place from the post sentences that mention it."""
    return tone.compute_entity_sentiment(
        inputs.english_posts(spark, data_dir), Resources(spark, data_dir)
    )


def account_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment and likes by account and month."""
    return tone.compute_monthly_account_sentiment(
        read_table(spark, data_dir, "posts"), Resources(spark, data_dir)
    )
