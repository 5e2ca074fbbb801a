"""Queries that run each operator on its full standard table with production settings, given ``(spark, data_dir)``."""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    floor,
    format_string,
    get,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from wordmill.llm.columns import is_finite_vector
from wordmill.llm.filter_audit import audit_filters, compute_text_statistics
from wordmill.llm.hyperplanes import find_near_duplicate_vectors
from wordmill.llm.license_templates import NAME
from wordmill.llm.licenses import scan_licenses
from wordmill.llm.lines import drop_recurring_lines
from wordmill.llm.mixing import plan_mix, repeating_weights
from wordmill.llm.packing import pack_documents
from wordmill.llm.quality import classify_quality
from wordmill.llm.search import top_k
from wordmill.llm.simhash import near_duplicate_groups
from wordmill.llm.substrings import remove_repeated_passages
from wordmill.llm.urls import ALLOW, BLOCK, Rule, filter_urls, rule_table
from wordmill.llm.warc import archive_pages, base32_sha1, restore_pages
from wordmill.llm.whitening import RowBlocks, Whitening, identity_error
from wordmill.runtime.storage import materialize, create_scratch_folder
from wordmill.sources.tables import table_path

SOURCE_WEIGHTS = repeating_weights([1, 2, 3])
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Placeholder, because the pages table has no fetch timestamp.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def standard_tokenizer(folder: str | None = None) -> str:
    """Return the path to the byte-level BPE tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = _read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    vectors = vectors.withColumn(
        "embedding", transform("embedding", lambda x: floor(x.cast("double") * 256))
    )
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5).withColumnRenamed(
        "neighbour_id", "vec_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    plan = plan_mix(_read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        _read_table(spark, data_dir, "documents"), standard_tokenizer()
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's record metadata, payload size and digest."""
    folder = create_scratch_folder(spark, "warc")
    payload = col("payload")
    archive_pages(_read_table(spark, data_dir, "pages"), folder, _UNKNOWN_DATE)
    size = length(payload).cast("long")
    digest = base32_sha1(payload)
    pages = restore_pages(spark, folder, payload_bytes=size, payload_digest=digest)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, which also apply to aliases declared by the pages."""
    return filter_urls(
        _read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, linking pairs with cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), 0.93, group_column="label"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, using a model fitted on the unlabelled documents."""
    return classify_quality(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality_score", "kept"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines whose template occurs in at least five documents and return each document's cleaned text."""
    cleaned = drop_recurring_lines(_read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", F.size("dropped_lines").alias("n_dropped"), "text"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return removed word counts and the remaining text's digest."""
    cleaned = remove_repeated_passages(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), 13
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group, linking pairs within Hamming distance 3."""
    groups = near_duplicate_groups(
        _read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight whitened components of each embedding, after quantizing to 1/1024 and adding 100,000.

    ``deviation`` is ``n`` squared times the squared distance from the mean, as an exact integer, or null on 64-bit
    overflow. ``identity_error`` is measured on the whitened rows.
    """
    vector = col("embedding")
    quantized = transform(vector, lambda x: floor(x.cast("double") * 1024) + 100_000.0)
    embeddings = _read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(vector)
    )
    blocks = RowBlocks.of(
        embeddings.select("vec_id", quantized.alias("embedding")).withColumn(
            "steps", vector
        )
    )
    whitening = Whitening.fit(blocks, 8)
    n = lit(blocks.n_rows).cast("long")

    def center_and_scale(value: Column, column_sum: Column) -> Column:
        return try_subtract(
            try_multiply(n, coalesce(value, lit(0)).try_cast("long")),
            column_sum.try_cast("long"),
        )

    centered = zip_with("steps", _double_array(blocks.sums), center_and_scale)
    deviation = aggregate(
        centered, n * 0, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = materialize(
        whitening.apply(blocks).select("vec_id", vector, deviation.alias("deviation")),
        "whitened",
    )
    return whitened.select(
        "vec_id", "deviation", posexplode(vector).alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(_double_array(whitening.explained), "index").alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and labelled documents removed, per source and step, for every ordering of five filters.

    The filters reject short (A), repetitive (B) and uppercase-heavy texts (C), texts with markup symbols (D) and
    duplicates after the first occurrence (E).
    """
    labels = _read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    docs = _read_table(spark, data_dir, "documents")
    text_stats = compute_text_statistics(
        docs, source=col("source"), has_symbol=col("text").rlike("[#$%&*|]")
    )
    reject_conditions = {
        "A": expr("n_words < 50"),
        "B": expr("100 * n_distinct_words < 65 * n_words"),
        "C": expr("100 * n_capitals > 5 * n_chars"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    tracked_labels = {"good": col("good"), "toxic": col("toxic")}
    audit = audit_filters(
        text_stats.join(labels, "doc_id", "left"),
        reject_conditions,
        part=col("source"),
        tracked=tracked_labels,
    )
    metric_columns = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return audit.by_step().select(
        "part",
        array_join("filter_order", "").alias("filter_order"),
        "step",
        *metric_columns,
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names, notices and quoted text in each document; ``score`` is the fraction of words matched.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only license name matches: their count, first
    and last start positions, and labels.
    """

    def concat_labels(matches_column: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_column)["label"])), ",")

    scanned = scan_licenses(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "names", F.filter("matches", lambda match: match.kind == NAME)
    ).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        array_min("names.first_word").alias("first_word"),
        array_max("names.first_word").alias("last_word"),
        concat_labels("names").alias("base_labels"),
        concat_labels("matches").alias("labels"),
        expr("n_covered / greatest(n_words, 1) AS score"),
    )


def _double_array(values: Iterable[float]) -> Column:
    return lit([float(value) for value in values]).cast("array<double>")


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))
