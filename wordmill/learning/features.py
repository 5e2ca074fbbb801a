"""Helpers for exploding treebanks into word rows and extracting word-level string features.

A feature *template* is a list of SQL expressions, such as ``lang, right(form, 3)``. A feature is the
template's ID concatenated with the values of its expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    lower,
    posexplode,
    regexp_replace,
    struct,
    translate,
    when,
)

from wordmill.functions.text import starts_with_category

WORD_KEY = ("doc_key", "sentence_num", "word_num")


def explode_treebank_words(treebank: DataFrame) -> DataFrame:
    """Return one row per word with its gold labels, treating each sentence as a separate document."""
    words = treebank.select("*", posexplode("words").alias("index", "labelled")).drop(
        "words"
    )
    keyed_words = words.selectExpr(
        "*",
        "sentence_id AS doc_key",
        "1L AS sentence_num",
        "index + 1L AS word_num",
        "index = 0 AS opens_sentence",
    )
    return (
        keyed_words.select("*", "labelled.*")
        .drop("index", "labelled")
        .withColumnRenamed("form", "word")
    )


def sentence_window() -> WindowSpec:
    return Window.partitionBy("doc_key", "sentence_num").orderBy("word_num")


def full_sentence_window() -> WindowSpec:
    return sentence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def nearest_non_null(direction: str, expression: str, offset: int = 1) -> Column:
    """Return the ``offset``-th nearest non-null value of a SQL expression within the sentence.

    ``direction`` is ``lag`` to search before the current word or ``lead`` to search after it.
    """
    return expr(
        f"{direction}({expression}, {offset}) IGNORE NULLS OVER (PARTITION BY doc_key, sentence_num ORDER BY word_num)"
    )


def word_shape(word: Column) -> Column:
    """Return the word shape feature.

    Words that start with a letter map to ``Xx``, ``XX`` or ``x`` by capitalization, or to ``link`` for URLs.
    In other words, four-digit numbers become ``0000``, other numbers ``0``, currency symbols ``$``, and
    everything from the first letter onward ``x``.
    """
    shape = translate(word, "123456789", "000000000")
    for pattern, replacement in (
        (r"(?<!0)(?!0000(?!0))0++(?:[.,]0++)*+", "0"),
        (r"\p{Sc}", r"\$"),
        (r"\p{L}.*", "x"),
    ):
        shape = regexp_replace(shape, pattern, replacement)
    # Fast path: the first two cases handle most words without a regex.
    return (
        when((word >= "a") & (word < "{") & ~word.contains("://"), "x")
        .when(word.isin(".", ","), word)
        .when(~starts_with_category(word, "L"), shape)
        .when(word.contains("://"), "link")
        .when(~starts_with_category(word, "Lu"), "x")
        .when(word.rlike(r"\p{Ll}"), "Xx")
        .otherwise("XX")
    )


def with_forms(words: DataFrame) -> DataFrame:
    """Add the lower-cased ``form`` and the ``shape`` of each word."""
    return words.withColumns({"form": lower("word"), "shape": word_shape(col("word"))})


def with_neighbours(
    words: DataFrame, cols: Sequence[str], reach: int, window: WindowSpec | None = None
) -> DataFrame:
    """Add the ``cols`` of up to ``reach`` words on each side as structs ``before1, after1, before2`` and so on."""
    window = window or sentence_window()
    neighbours = {}
    for offset in range(1, reach + 1):
        neighbours[f"before{offset}"] = lag("described", offset).over(window)
        neighbours[f"after{offset}"] = lead("described", offset).over(window)
    return (
        words.withColumn("described", struct(*cols))
        .withColumns(neighbours)
        .drop("described")
    )


def feature(template_id: int, template: str) -> str:
    """Build the SQL expression for one feature."""
    return f"concat_ws('\\t', '{template_id}', {template})"


def feature_array(templates: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(feature(i, template) for i, template in enumerate(templates))})"
    )


def hashed_features(templates: Sequence[str]) -> Column:
    """Like :func:`feature_array`, but hash features instead of building strings. Use when rows far outnumber words."""
    return expr(
        f"array({', '.join(f'xxhash64({i}, {template})' for i, template in enumerate(templates))})"
    )
