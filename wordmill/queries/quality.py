"""Data quality checks for source tables, annotator output and language resources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators.documents import (
    distinct_documents,
    drop_null_text,
    select_documents,
)
from wordmill.operators.entities import find_mentions
from wordmill.operators.segment import segment_words
from wordmill.plans.annotation import read_source
from wordmill.quality import agreement, annotations, corpus
from wordmill.queries import inputs
from wordmill.sources.resources import Resources
from wordmill.sources.tables import read_table

_OFFSET_COLUMNS = ("start_char", "end_char")


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and output row counts for an entity extraction run on the posts."""
    rows = read_source(spark, inputs.posts_source(data_dir))
    return corpus.run_counts(
        rows, partial(find_mentions, resources=Resources(spark, data_dir))
    )


def audit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the raw posts, per declared language."""
    rows = read_source(spark, inputs.posts_source(data_dir, "lang"))
    return corpus.audit_corpus(rows, read_table(spark, data_dir, "lexicon"))


def word_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word IDs that would collide if conversation turns used the conversation ID as their identifier."""
    rows = select_documents(
        read_table(spark, data_dir, "conversations"), "conv_id", "text"
    )
    words = segment_words(
        distinct_documents(drop_null_text(rows)), Resources(spark, data_dir)
    )
    return corpus.find_word_id_collisions(words)


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 out-of-vocabulary words per language in the long documents, by document frequency."""
    return corpus.find_lexicon_gaps(
        inputs.long_documents(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def audit_word_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parsed words whose offsets do not match the source text."""
    return annotations.find_invalid_offsets(
        inputs.parsed_docs(spark, data_dir, "form", *_OFFSET_COLUMNS)
    )


def validate_dependency_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each parsed sentence forms a single dependency tree."""
    return annotations.validate_trees(inputs.parsed_docs(spark, data_dir, "head"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 mentions per entity type, with context, for manual review."""
    return annotations.sample_mentions(inputs.parsed_docs(spark, data_dir))


def evaluate_rule_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based tagger's F1 score against the treebank, per language and tag."""
    return annotations.tag_scores(inputs.rule_tagged_treebank(spark, data_dir))


def annotator_tag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of the two annotators' part-of-speech tags."""
    docs = inputs.parsed_docs(spark, data_dir, "upos", *_OFFSET_COLUMNS)
    return agreement.tag_confusion(docs, inputs.parsed_tokens(spark, data_dir))


def annotator_head_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-annotator agreement on dependency heads."""
    docs = inputs.parsed_docs(
        spark, data_dir, "form", "head", "deprel", *_OFFSET_COLUMNS
    )
    return agreement.head_agreement(docs, inputs.parsed_tokens(spark, data_dir))


def annotator_entity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-annotator agreement on entity mentions."""
    return agreement.entity_agreement(
        inputs.parsed_docs(spark, data_dir), inputs.parsed_tokens(spark, data_dir)
    )
