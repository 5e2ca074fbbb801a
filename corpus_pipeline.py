"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns, regardless of
their names. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from wordmill.llm.columns import NON_WHITESPACE_PATTERN, unwrap_rows, wrap_rows
from wordmill.llm.lines import drop_recurring_lines
from wordmill.llm.mixing import mix_sources
from wordmill.llm.packing import pack_documents
from wordmill.llm.quality import drop_low_quality
from wordmill.llm.queries import SOURCE_WEIGHTS, standard_tokenizer
from wordmill.llm.simhash import drop_near_duplicates
from wordmill.runtime.storage import materialize
from wordmill.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null texts and texts with no words, using a classifier fit on ``docs``."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from each text and drop documents that become blank as a result.

    ``n_chars`` is recomputed from the cleaned text. Texts that were already null or blank are kept as they are,
    and duplicate rows are treated identically.
    """
    cleaned_df = drop_recurring_lines(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    filtered_df = cleaned_df.filter(
        (size("dropped_lines") == 0) | col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return unwrap_rows(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null texts and texts with no words share a cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, matches its target weight."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, into 2,048-token sequences. Return one row per chunk."""
    return pack_documents(docs, standard_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_near_copies),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared storage for the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
