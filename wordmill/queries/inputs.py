"""Helpers that load the standard tables with the schemas the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wordmill.learning.features import explode_treebank_words
from wordmill.learning.language_pack import build_language_pack
from wordmill.operators.documents import (
    UNDETERMINED_LANGUAGE,
    clean_documents,
    unique_documents,
)
from wordmill.operators.tagging import tag_words
from wordmill.plans.annotation import read_source
from wordmill.plans.settings import Source
from wordmill.runtime.joins import repartition_if_small
from wordmill.runtime.storage import create_scratch_folder
from wordmill.sources.csv_files import unpack_files
from wordmill.sources.resources import Resources
from wordmill.sources.tables import read_parsed_docs, read_table, table_path

COMMENT_COLUMNS = ("comment_id", "comment_text")
POST_COLUMNS = ("post_id", "message")


def posts_source(data_dir: str, language_column: str | None = None) -> Source:
    return Source(
        "posts",
        *POST_COLUMNS,
        path=table_path(data_dir, "posts"),
        language_column=language_column
    )


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned documents from ``posts``, treating them all as English."""
    return clean_documents(read_source(spark, posts_source(data_dir)))


def multilingual_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned documents from ``posts``, using each post's declared language."""
    return clean_documents(
        read_source(spark, posts_source(data_dir, "lang")), language=None
    )


def long_documents(
    spark: SparkSession, data_dir: str, name_unknown_language: bool = False
) -> DataFrame:
    """Load the ``documents`` table with its raw language codes, optionally marking null codes as undetermined."""
    language = (
        coalesce("lang", lit(UNDETERMINED_LANGUAGE))
        if name_unknown_language
        else col("lang")
    )
    return unique_documents(
        read_table(spark, data_dir, "documents"), "doc_id", "text", language
    )


def parsed_docs(spark: SparkSession, data_dir: str, *word_fields: str) -> DataFrame:
    """Load ``parsed_docs`` with the given word fields. With no fields, drop ``sentences`` for entity-only queries."""
    if not word_fields:
        return read_table(spark, data_dir, "parsed_docs").drop("sentences")
    return repartition_if_small(
        read_parsed_docs(spark, data_dir, word_fields), "doc_id"
    )


def parsed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parsed_tokens")


def rule_tagged_treebank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treebank words with ``gold_upos`` and a predicted ``upos``, using the same rules for all languages."""
    words = explode_treebank_words(
        read_table(spark, data_dir, "treebank")
    ).withColumnRenamed("upos", "gold_upos")
    return tag_words(
        words.drop("lemma", "xpos", "feats"),
        Resources(spark, data_dir),
        capitalized_nouns=(),
    )


def language_pack(spark: SparkSession, data_dir: str) -> str:
    """Build a language pack from the manually annotated tables in a new scratch folder and return its path."""
    folder = create_scratch_folder(spark, "language-pack")
    build_language_pack(
        read_table(spark, data_dir, "treebank"),
        read_table(spark, data_dir, "rated_posts"),
        folder,
    )
    return folder


def unpack_csv_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Unpack a table of CSV files into a new scratch folder and return its path."""
    folder = create_scratch_folder(spark, "files")
    unpack_files(read_table(spark, data_dir, table), folder)
    return folder
