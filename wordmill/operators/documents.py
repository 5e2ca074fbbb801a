"""Convert source rows to documents: select columns, quarantine invalid rows and deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    when,
)

from wordmill.functions.keys import document_key
from wordmill.schemas import QUARANTINE
from wordmill.sources.csv_files import select_columns_by_header
from wordmill.sources.tables import require_columns

MAX_DOCUMENT_CHARS = 1_000_000
UNDETERMINED_LANGUAGE = "und"


def is_too_long(text: Column) -> Column:
    """Check whether a text exceeds the limit. The cheap byte-length check avoids counting code points for most texts."""
    return (octet_length(text) > MAX_DOCUMENT_CHARS) & (
        length(text) > MAX_DOCUMENT_CHARS
    )


def rejection_reason() -> Column:
    """Return the quarantine reason based on ``identifier`` and ``text``, or null if the row is valid."""
    return when(isnull("identifier"), "null_id").when(
        is_too_long(col("text")), "too_long"
    )


def select_documents(
    source: DataFrame,
    id_column: str,
    text_column: str,
    language_column: str | None = None,
) -> DataFrame:
    """Select source columns by name, returning ``file_name, identifier, text, reason`` and optionally ``lang``.

    No rows are dropped. ``reason`` flags rows to quarantine; ``file_name`` is null because the source is a table.
    """
    column_map = {"identifier": id_column, "text": text_column} | (
        {"lang": language_column} if language_column else {}
    )
    require_columns(source, list(column_map.values()), "The source")
    columns = [
        _column_named(name).cast("string").alias(alias)
        for alias, name in column_map.items()
    ]
    selected = source.select(lit(None).cast("string").alias("file_name"), *columns)
    return selected.withColumn("reason", rejection_reason())


def select_csv_documents(
    records: DataFrame,
    id_column: str,
    text_column: str,
    language_column: str | None = None,
) -> DataFrame:
    """Like :func:`select_documents`, for CSV records. Malformed rows keep their raw record as ``text``."""
    language_map = {"lang": language_column} if language_column else {}
    selected = select_columns_by_header(
        records, identifier=id_column, text=text_column, **language_map
    )
    validated = selected.withColumns(
        {
            "identifier": expr("if(reason IS NULL, identifier, NULL)"),
            "text": expr("if(reason IS NULL, text, record)"),
            "reason": coalesce("reason", rejection_reason()),
        }
    )
    return validated.drop("record")


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their rejection reason."""
    return df.filter("reason IS NOT NULL").to(QUARANTINE)


def drop_null_text(df: DataFrame) -> DataFrame:
    """Drop rows with null text. Empty and whitespace-only texts are valid documents and are kept."""
    return df.filter("text IS NOT NULL")


def distinct_documents(
    df: DataFrame, language: str | Column | None = "en"
) -> DataFrame:
    """Deduplicate rows on ``identifier`` and ``text``.

    With ``language=None`` a document's language is the minimum lowercased ``lang`` among its rows. If ``language``
    is a column, its value is used as is and must be the same for all duplicates.
    Duplicates are combined before the shuffle, and the result is partitioned by ``doc_key``, so the annotators
    need no further shuffle.
    """
    if isinstance(language, Column):
        df = df.withColumn("lang", language)
        lang = first("lang")
    else:
        lang = (
            lit(language)
            if language
            else coalesce(F.min(lower("lang")), lit(UNDETERMINED_LANGUAGE))
        )
    keyed = df.withColumn("doc_key", document_key(col("identifier"), col("text")))
    return keyed.groupBy("doc_key").agg(
        first("identifier").alias("identifier"),
        lang.alias("lang"),
        first("text").alias("text"),
    )


def clean_documents(df: DataFrame, language: str | Column | None = "en") -> DataFrame:
    """Drop rejected and null-text rows from the output of :func:`select_documents`, then deduplicate."""
    return distinct_documents(drop_null_text(df).filter("reason IS NULL"), language)


def unique_documents(
    source: DataFrame, id_column: str, text_column: str, language: Column
) -> DataFrame:
    """Build documents from a source whose ids are known to be unique and non-null, which avoids hashing the texts."""
    require_columns(source, [id_column, text_column], "The source")
    key = _column_named(id_column)
    return drop_null_text(
        source.select(
            key.alias("doc_key"),
            key.cast("string").alias("identifier"),
            language.alias("lang"),
            _column_named(text_column).alias("text"),
        )
    )


def _column_named(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
