"""Individual annotation steps that return their results without writing them to a sink."""

from pyspark.sql import DataFrame, SparkSession

from wordmill.functions.keys import word_id
from wordmill.operators import documents as cleaning
from wordmill.operators import segment
from wordmill.plans.annotation import read_source
from wordmill.plans.backends import RulesBackend
from wordmill.queries import inputs
from wordmill.schemas import PART_OF_SPEECH
from wordmill.sources.catalog import Namespace
from wordmill.sources.resources import Resources


def _annotate_long_documents(
    spark: SparkSession, data_dir: str, task: str
) -> DataFrame:
    return RulesBackend(Resources(spark, data_dir)).annotate(
        inputs.long_documents(spark, data_dir), task
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated ID and text pairs from the posts, writing rejected rows to a quarantine table."""
    rows = read_source(spark, inputs.posts_source(data_dir))
    Namespace.scratch(spark).write(cleaning.rejected_rows(rows), "posts_set_aside")
    return cleaning.clean_documents(rows).select("identifier", "text")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the posts into words and punctuation, with character offsets."""
    tokens = segment.tokenize(inputs.english_posts(spark, data_dir))
    return tokens.select("identifier", "token_num", "word", "start_char", "end_char")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the posts into numbered sentences."""
    sentences = segment.split_sentences(
        inputs.english_posts(spark, data_dir), Resources(spark, data_dir)
    )
    return sentences.select(
        "identifier",
        "sentence_num",
        "n_words",
        "start_char",
        "end_char",
        "sentence_text",
    )


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the long documents into words and expand language-specific contractions."""
    resources = Resources(spark, data_dir)
    words = segment.segment_words(inputs.long_documents(spark, data_dir), resources)
    expanded = segment.expand_contractions(words, resources)
    return expanded.select(
        "identifier",
        "sentence_num",
        "word_num",
        "word",
        "expanded",
        "start_char",
        "end_char",
    )


def tag_mixed_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the words in each post using the resources for its language."""
    backend = RulesBackend(Resources(spark, data_dir), split_contractions=True)
    words = backend.tagged_words(inputs.multilingual_posts(spark, data_dir))
    return words.withColumn("word_id", word_id()).select(
        "identifier", "lang", *PART_OF_SPEECH.names[1:]
    )


def part_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run part-of-speech tagging on the long documents, using each document's language."""
    return _annotate_long_documents(spark, data_dir, "pos")


def morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run morphological analysis on the long documents, using each document's language."""
    return _annotate_long_documents(spark, data_dir, "morphology")


def parse_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dependency parsing on the long documents, using each document's language."""
    return _annotate_long_documents(spark, data_dir, "depparse")


def named_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run named entity recognition on the long documents, across all languages."""
    return _annotate_long_documents(spark, data_dir, "ner")


def sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sentiment analysis on the long documents, using each document's language."""
    return _annotate_long_documents(spark, data_dir, "sentiment")
