"""Build the result tables from words, arcs and mentions. This is the final step for every backend."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from wordmill import schemas
from wordmill.functions.features import feature_value
from wordmill.functions.keys import word_id
from wordmill.runtime.storage import materialize
from wordmill.sources.tables import require_columns

WORD_TASKS = ("pos", "depparse", "morphology")

_WORD_COLUMNS = (
    *(
        "identifier",
        "text_sha256",
        "lang",
        "sentence_num",
        "word_num",
        "word",
        "start_char",
        "end_char",
    ),
    *("lemma", "upos", "xpos", "feats", "relation", "head_num", "head"),
)
# The materialized annotation is always fully scanned, so Parquet statistics would only add per-value write overhead.
_DISABLE_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the schema's column order, types and descriptions to a DataFrame.

    A missing column raises immediately; a null identifier fails the job at execution time.
    """
    require_columns(df, schema.names, "The result")
    identifier = expr(
        "coalesce(string(identifier), raise_error('A result row has no identifier'))"
    )
    return df.withColumn("identifier", identifier).to(schema)


def union_results(schema: StructType, *batches: DataFrame) -> DataFrame:
    """Union result batches by column name, keeping duplicates."""
    return reduce(
        DataFrame.unionByName, (conform_to_schema(batch, schema) for batch in batches)
    )


def entity_table(mentions: DataFrame) -> DataFrame:
    return conform_to_schema(mentions, schemas.ENTITIES)


def sentiment_table(scores: DataFrame) -> DataFrame:
    return conform_to_schema(scores, schemas.SENTIMENT)


def part_of_speech_table(words: DataFrame) -> DataFrame:
    """Build the part-of-speech table. Language-detected input has ``text_sha256``, which is kept with ``lang``."""
    schema = (
        schemas.DETECTED_PART_OF_SPEECH
        if "text_sha256" in words.columns
        else schemas.PART_OF_SPEECH
    )
    return conform_to_schema(words.withColumn("word_id", word_id()), schema)


def pivot_features(words: DataFrame, first_only: bool = False) -> DataFrame:
    """Parse ``feats`` into the 13 feature columns. ``first_only`` truncates values like ``Int,Rel`` to ``Int``."""
    feats = col("feats")
    return words.withColumns(
        {
            f"features_{key}": feature_value(feats, key, first_only)
            for key in schemas.FEATURES
        }
    )


def morphology_table(words: DataFrame, first_only: bool = False) -> DataFrame:
    return conform_to_schema(
        pivot_features(words, first_only).withColumn("word_id", word_id()),
        schemas.MORPHOLOGY,
    )


def depparse_table(arcs: DataFrame) -> DataFrame:
    columns = {"word_id": word_id(), "head_id": word_id("head_num")}
    for field, name in {
        "word": "text",
        "lemma": "lemma",
        "start_char": "start_char",
        "end_char": "end_char",
    }.items():
        columns[f"word_{name}"] = col(field)
        columns[f"head_{name}"] = col(f"head.{field}")
    return conform_to_schema(arcs.withColumns(columns), schemas.DEPPARSE)


def word_tables(
    words: DataFrame, tasks: Sequence[str], first_feature_only: bool = False
) -> dict[str, DataFrame]:
    """Build tables for the given ``WORD_TASKS`` from one annotation, which must contain arcs for ``depparse``.

    If several tables need the annotation, it is materialized first to avoid recomputing it.
    """
    return project_word_tables(
        store_annotation(words, tasks) if len(tasks) > 1 else words,
        tasks,
        first_feature_only,
    )


def store_annotation(
    words: DataFrame, tasks: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Materialize the columns required by the tasks' result tables, plus any ``extra_cols``."""
    projected = words.select(
        *extra_cols, *(name for name in _WORD_COLUMNS if name in words.columns)
    )
    if "depparse" in tasks:
        projected = projected.withColumn("head", col("head").dropFields("word_num"))
    return materialize(projected, "words", _DISABLE_STATISTICS_OPTIONS)


def project_word_tables(
    words: DataFrame, tasks: Sequence[str], first_feature_only: bool = False
) -> dict[str, DataFrame]:
    """Like :func:`word_tables`, but without materializing the annotation."""
    builders = {
        "pos": part_of_speech_table,
        "depparse": depparse_table,
        "morphology": partial(morphology_table, first_only=first_feature_only),
    }
    return {task: builders[task](words) for task in tasks}
