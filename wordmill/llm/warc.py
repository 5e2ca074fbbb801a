"""Write web pages to WARC files with deduplicated payloads, and read them back."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    spark_partition_id,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from wordmill.llm.warc_source import SCHEMA, WarcDataSource
from wordmill.runtime.joins import lookup
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import SharedPath, materialize

PAGE_ID_HEADER = "Page-ID"

_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
# The WARC 1.1 profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session. Also enables Spark's filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set(_PUSHDOWN_SETTING, "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read the records at ``path`` that match ``where``; see :class:`WarcDataSource`.

    Comparisons on header columns are pushed down to the reader. Select ``columns`` to avoid loading payloads.
    """
    register_warc(spark)
    schema = StructType.fromDDL(SCHEMA)
    schema = StructType([schema[name] for name in columns]) if columns else schema
    records = spark.read.load(
        SharedPath(spark, path).uri, "warc", schema, pushFilters=True, **options
    ).filter(where)
    # Spark 4.1 keeps one Python reader per loaded DataFrame, so a filter pushed down by one query would leak into all
    # others. This predicate is a pushdown barrier for later filters, since Spark cannot tell that it is always true.
    return records.filter(spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: str,
    *,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    **options: object,
) -> None:
    """Append one record per page to the archives at ``path``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a ``response``
    record, and its duplicates get ``revisit`` records that refer to it and have no payload. Pages are compared by
    SHA-256 and only the digests are grouped, so heavily duplicated pages do not cause skew. ``captured_at`` is the
    record date, e.g. ``2024-01-31T12:00:00Z``. The page id is stored in the ``Page-ID`` header.

    Null HTML becomes an empty payload, and a null URL omits the target URI. A page with a null id is always a response
    and is never referenced. Duplicate rows produce identical records. Long pages are never split or truncated, and
    other columns are ignored. Empty input produces an empty directory.
    """
    spark = pages.sparkSession
    register_warc(spark)
    payload = col("payload")
    page_id = col("page_id")
    pages = pages.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).alias("target_uri"),
        coalesce(col(html_column), lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2(payload, 256)))
    duplicates = pages.filter(length(payload) >= min_revisit_bytes).groupBy("content")
    duplicates = duplicates.agg(
        F.max("page_id").alias("response_id"), F.min("page_id").alias("first_id")
    )
    duplicates = materialize(
        duplicates.filter("first_id < response_id").drop("first_id"), "payloads"
    )

    is_revisit = coalesce(page_id < col("response_id"), lit(False))
    profile = when(is_revisit, _REVISIT_PROFILE)
    records = lookup(pages, duplicates, ["content"], salt_by=["page_id"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        lit(captured_at).alias("date"),
        "target_uri",
        when(is_revisit, _record_id(col("response_id"))).alias("refers_to"),
        concat(lit("sha1:"), base32_sha1(payload)).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            lit(PAGE_ID_HEADER), page_id.cast("string"), lit("WARC-Profile"), profile
        ).alias("headers"),
        format_string(_HTTP_HEAD, length(payload)).alias("http_head"),
        when(~is_revisit, payload).alias("payload"),
    )
    records.write.format("warc").mode("append").options(**options).save(
        SharedPath(spark, path).uri
    )


def restore_pages(spark: SparkSession, path: str, **summaries: Column) -> DataFrame:
    """Read pages written by :func:`archive_pages`: ``page_id, url, record_type, refers_to`` and the full ``payload``.

    ``refers_to`` is the page id of a revisit's response. If that record is missing, it and the payload are null.
    ``summaries`` are expressions over ``payload`` to return in its place. They are evaluated once per response at
    read time, so the payloads are not carried downstream.
    """
    summaries = summaries or {"payload": col("payload")}
    page_id = col("headers")[PAGE_ID_HEADER].try_cast("long")
    page_cols = [
        page_id.alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]
    common_cols = ["record_type", "target_uri", "headers"]
    responses = read_warc(
        spark, path, [*common_cols, "record_id", "payload"], "record_type = 'response'"
    )
    responses = responses.select(
        *page_cols,
        "record_id",
        *(summary.alias(name) for name, summary in summaries.items()),
    )
    responses = materialize(responses, "responses")
    revisits = read_warc(
        spark, path, [*common_cols, "refers_to"], "record_type = 'revisit'"
    )
    revisits = materialize(
        revisits.select(*page_cols, col("refers_to").alias("record_id")), "revisits"
    )

    referenced_responses = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    referenced_responses = referenced_responses.select(
        "record_id", col("page_id").alias("refers_to"), *summaries
    )
    referenced_responses = materialize(
        referenced_responses.dropDuplicates(["record_id"]), "revisited"
    )
    revisits = lookup(
        revisits, referenced_responses, ["record_id"], salt_by=["page_id"]
    )
    pages = revisits.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", *summaries)


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 digest in RFC 4648 base32, as used in WARC files. Ten hex digits map to eight base32 digits."""
    parts = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(parts, lambda part: lpad(conv(part, 16, 32), 8, "0")), ""
    )
    return translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and content hash, so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws("/", page_id, F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
