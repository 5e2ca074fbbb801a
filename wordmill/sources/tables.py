"""Schemas and validating readers for the input tables, stored as ``<folder>/<name>.parquet``."""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_ANALYSIS_FIELDS_DDL = "lemma string, upos string, xpos string, feats string"

_TABLE_SCHEMAS = {
    "posts": (
        "post_id bigint, account_id bigint, posted_at timestamp, collected_at timestamp, lang string,"
        " post_type string, likes bigint, message string"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "conversations": "conv_id bigint, text string",
    "comment_files": "file_name string, arrived_at timestamp, csv_text string",
    "staged_files": "file_name string, csv_text string",
    "parsed_docs": (
        "doc_id bigint, account_id bigint, lang string, posted_at timestamp, parsed_at timestamp, body string,"
        f" sentences array<array<struct<form string, {_ANALYSIS_FIELDS_DDL}, head int, deprel string,"
        " start_char int, end_char int>>>,"
        " entities array<struct<entity_type string, start_char int, end_char int>>"
    ),
    "parsed_tokens": (
        "doc_id bigint, token_index int, account_id bigint, sent_start boolean, form string, start_char int,"
        f" {_ANALYSIS_FIELDS_DDL}, head_index int, deprel string, entity_iob string, entity_type string"
    ),
    "treebank": (
        "sentence_id bigint, passage_id bigint, lang string, fold string,"
        f" words array<struct<form string, space_after boolean, {_ANALYSIS_FIELDS_DDL}, head int, deprel string,"
        " entity_tag string>>"
    ),
    "rated_posts": "rating_id bigint, lang string, fold string, message string, sentiment string",
    "lexicon": f"entry_id bigint, lang string, form string, {_ANALYSIS_FIELDS_DDL}, frequency bigint",
    "suffix_rules": (
        "lang string, suffix string, min_length int, replacement string, upos string, xpos string, feats string"
    ),
    "cue_words": "lang string, form string, kind string, expansion array<string>",
    "gazetteer": "entity_id bigint, phrase string, entity_type string, priority int",
    "polarity": "lang string, form string, score int",
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@cache
def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(_TABLE_SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def require_columns(df: DataFrame, columns: Sequence[str], input_name: str) -> None:
    actual_columns = df.columns
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise MissingColumnError(
            f"{input_name} lacks {', '.join(missing)}; it has {', '.join(actual_columns)}"
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises if the table, a column or a nested field is missing."""
    return _read_validated_parquet(
        spark, table_path(folder, name), declared_schema(name)
    )


def read_parsed_docs(
    spark: SparkSession, folder: str, word_fields: Sequence[str]
) -> DataFrame:
    """Read ``parsed_docs``, pruning each word struct to ``word_fields``.

    Spark does not prune fields nested under two levels of arrays, so the read schema is pruned explicitly.
    """
    full_schema = declared_schema("parsed_docs")
    word_schema = full_schema["sentences"].dataType.elementType.elementType
    sentences = StructField(
        "sentences",
        ArrayType(ArrayType(StructType([word_schema[name] for name in word_fields]))),
    )
    pruned_schema = StructType(
        [sentences if field.name == "sentences" else field for field in full_schema]
    )
    return _read_validated_parquet(
        spark, table_path(folder, "parsed_docs"), pruned_schema
    )


def _read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    actual_fields = set(_iter_field_paths(spark.read.parquet(path).schema))
    missing = [
        field for field in _iter_field_paths(schema) if field not in actual_fields
    ]
    if missing:
        raise MissingColumnError(f"{path} lacks {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def _iter_field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from _iter_field_paths(field.dataType, f"{prefix}{field.name}.")
