"""Shared column expressions, and helpers for passing input columns through an operator without name collisions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")), lit(0)).cast(
        "long"
    )


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null struct of ``id`` and a 128-bit content ``digest`` that distinguishes documents sharing an ID."""
    hashes = (
        xxhash64(lit(name), *content_columns).alias(name) for name in ("high", "low")
    )
    return struct(
        col(id_column).cast("long").alias("id"), struct(*hashes).alias("digest")
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def wrap_rows(input_df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return input_df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and add ``results``, overwriting columns of the same name."""
    names = wrapped_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in results.items()}
    return wrapped_df.select(*columns.values())
