"""Word vectors trained on unlabelled text, and part-of-speech tags predicted from them.

The vocabulary stays distributed throughout. Each language's words are split into shards of bounded size, and only
moment matrices, whose size depends solely on the number of dimensions, are aggregated across shards.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lit,
    lower,
    pmod,
    struct,
    when,
    xxhash64,
)

from wordmill.functions.arrays import once
from wordmill.functions.text import split_words
from wordmill.learning.features import feature
from wordmill.learning.learners import MAX_LABELS, BackoffTable, Stored
from wordmill.learning.words import Tagger
from wordmill.operators.ranking import top_per_group
from wordmill.runtime.joins import lookup, partition_by
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

SHARD_WORDS_SETTING = "spark.wordmill.shardWords"
DEFAULT_SHARD_WORDS = 50_000

# The second pass buckets rare context words by the signs of this many leading dimensions of their first-pass vectors.
_GROUP_BITS = 5
# A word's sample weight grows with its frequency, capped at this count.
_MIN_RELIABLE_COUNT = 20
_RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class WordVectors(Stored):
    """Word embeddings. ``table`` has one row per ``lang`` and lowercased ``form``, with ``n_words`` and ``vector``."""

    table: DataFrame

    @classmethod
    def learn(
        cls, documents: DataFrame, n_dimensions: int = 32, n_landmarks: int = 100
    ) -> Self:
        """Learn a unit-length context vector for every word in the documents, with no frequency cutoff.

        A word's profile is the distribution of its left and right context words, and its vector is the PCA projection
        of the profile's square roots (following Lebret and Collobert, 2014). Each of a language's ``n_landmarks`` most
        frequent words is its own context class. All other words share one class in the first pass and are bucketed by
        their first-pass vector in the second (following Lamar et al., 2010). Each language has its own vector space,
        and a word that does not differ from its language's mean gets the zero vector.
        """
        bigrams = materialize(_count_bigrams(documents), "neighbours")
        counts = bigrams.groupBy("lang", col("right").alias("form")).agg(
            F.sum("count").alias("n_words")
        )
        landmarks = top_per_group(
            counts.dropna(), ["lang"], [desc("n_words"), "form"], n_landmarks
        )
        landmarks = materialize(
            landmarks.selectExpr("lang", "form", "rank_num + 1 AS kind"), "landmarks"
        )

        n_classes = n_landmarks + 2
        first_pass = _compute_principal_components(
            bigrams, landmarks, n_classes, _GROUP_BITS
        )
        bucket = sum(
            (col("vector")[bit] > 0).cast("int") * 2**bit for bit in range(_GROUP_BITS)
        )
        classes = lookup(first_pass, landmarks, ["lang", "form"], salt_by=["form"])
        classes = materialize(
            classes.select(
                "lang", "form", coalesce("kind", n_classes + bucket).alias("kind")
            ),
            "kinds",
        )
        second_pass = _compute_principal_components(
            bigrams, classes, n_classes + 2**_GROUP_BITS, n_dimensions
        )
        norm = expr(
            "sqrt(aggregate(vector, 0D, (total, entry) -> total + entry * entry))"
        )
        unit_vector = expr(
            "transform(vector, entry -> coalesce(try_divide(entry, length), 0D))"
        )
        return cls(
            second_pass.withColumn("length", once(norm))
            .withColumn("vector", unit_vector)
            .drop("length")
        )

    def suggest_tags(self, examples: DataFrame) -> DataFrame:
        """Return the table with ``predicted_upos``, from a per-language ridge regression of example tags on vectors.

        The prediction is null for any language in which none of the example words has a vector.
        """
        tags = sorted(
            tag for (tag,) in examples.select("upos").distinct().take(MAX_LABELS + 1)
        )
        if len(tags) > MAX_LABELS:
            raise ValueError(f"The examples have more than {MAX_LABELS} different tags")
        tag_array = lit(tags).cast("array<string>")
        tag_counts = examples.groupBy(
            "lang", lower("word").alias("form"), "upos"
        ).count()
        count_entry = struct(
            (array_position(tag_array, col("upos")) - 1).alias("index"), "count"
        )
        tag_counts = tag_counts.groupBy("lang", "form").agg(
            collect_list(count_entry).alias("votes")
        )
        labelled = self.table.join(tag_counts, ["lang", "form"], "left")
        moments, solve = (
            partial(func, n_tags=len(tags))
            for func in (_regression_moments, _solve_ridge)
        )
        scored = _fit_transform(
            labelled,
            self.table,
            ["n_words", "vector"],
            _vector_design_matrix,
            moments,
            solve,
        )
        best_tag = get(
            tag_array, expr("int(array_position(mapped, array_max(mapped))) - 1")
        )
        return scored.withColumn(
            "predicted_upos", when(array_max("mapped") > 0, best_tag)
        ).drop("mapped")


def build_tagger_hints(suggestions: DataFrame) -> BackoffTable:
    """Convert ``suggest_tags`` output to :class:`Tagger` hints: each form's predicted tag and log-frequency bucket."""
    support = "least(int(log(3, n_words)), 3)"
    hints = suggestions.selectExpr(
        f"{feature(0, Tagger.BY_FORM[0])} AS feature",
        f"predicted_upos || {support} AS label",
    )
    return BackoffTable(materialize(hints.dropna(), "hints"))


def _count_bigrams(documents: DataFrame) -> DataFrame:
    """Count lowercased ``left, right`` bigrams per language. Null marks the start or end of a text."""
    texts = partition_by(documents, "doc_key").select(
        "lang", once(split_words(col("text"))).alias("words")
    )
    bigrams = texts.selectExpr(
        "lang",
        "inline(arrays_zip(array_prepend(words, string(NULL)), words)) AS (left, right)",
    )
    return bigrams.groupBy(
        "lang", *(lower(side).alias(side) for side in ("left", "right"))
    ).count()


def _compute_principal_components(
    bigrams: DataFrame, classes: DataFrame, n_classes: int, n_dimensions: int
) -> DataFrame:
    """Run PCA on the context profiles and return ``lang, form, n_words, vector``.

    Context words are counted by class (``kind``), using 0 for a text boundary and 1 for words not in ``classes``.
    """
    both_directions = "stack(2, right, 0, left, left, 1, right) AS (word, side, form)"
    contexts = bigrams.selectExpr("lang", "count", both_directions).filter(
        "word IS NOT NULL"
    )
    index = expr(f"side * {n_classes} + coalesce(kind, int(form IS NOT NULL)) AS index")
    profiles = (
        lookup(contexts, classes, ["lang", "form"], salt_by=["word"])
        .groupBy("lang", col("word").alias("form"), index)
        .agg(F.sum("count").alias("count"))
        .groupBy("lang", "form")
        .agg(
            expr("sum(count) div 2 AS n_words"),
            collect_list(struct("index", "count")).alias("profile"),
        )
    )
    profiles = materialize(profiles, "profiles")
    design = partial(_sqrt_profile_design_matrix, width=2 * n_classes)
    moments = partial(_second_moments, design=design)
    solve = partial(_fit_pca_projection, n_dimensions=n_dimensions)
    return _fit_transform(
        profiles, profiles, ["n_words"], design, moments, solve
    ).withColumnRenamed("mapped", "vector")


def _fit_transform(
    words: DataFrame,
    vocabulary: DataFrame,
    keep_cols: Sequence[str],
    design: Callable[[pa.Table], np.ndarray],
    moments: Callable[[pa.Table], np.ndarray],
    solve: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Fit and apply a linear model per language, returning ``lang, form``, the ``keep_cols`` and ``mapped``.

    ``mapped`` is the ``design`` matrix times the coefficients that ``solve`` computes from the square ``moments``
    matrices summed over all shards. ``vocabulary`` is a materialized table with the same words as ``words``.
    """
    spark, shard_keys, keep_cols = (
        words.sparkSession,
        ["lang", "shard"],
        ["lang", "form", *keep_cols],
    )
    ship_package(spark)

    def compute_moments(rows: pa.Table) -> pa.Table:
        return rows.select(["lang", "n_shards"])[:1].append_column(
            "matrix", [[moments(rows).tobytes()]]
        )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + sum(
                np.frombuffer(matrix) for matrix in batch["matrix"].to_pylist()
            )
        matrix = solve(total.reshape(round(len(total) ** 0.5), -1))
        yield batch.select(["lang", "n_shards"])[:1].append_column(
            "matrix", pa.array([matrix.tobytes()])
        )

    def transform(rows: pa.Table, model: pa.Table) -> pa.Table:
        outputs = []
        if len(rows):
            inputs = design(rows)
            # Round so that identical inputs give identical results regardless of their position in a shard.
            outputs = (
                inputs
                @ np.frombuffer(model["matrix"][0].as_py()).reshape(inputs.shape[1], -1)
            ).round(9)
        return rows.select(keep_cols).append_column(
            "mapped", pa.array(list(outputs), pa.list_(pa.float64()))
        )

    shard_size = int(spark.conf.get(SHARD_WORDS_SETTING, str(DEFAULT_SHARD_WORDS)))
    n_shards = materialize(
        vocabulary.groupBy("lang").agg(ceil(count("*") / shard_size).alias("n_shards")),
        "sizes",
    )
    sharded = lookup(words, n_shards, ["lang"], salt_by=["form"])
    sharded = sharded.withColumn("shard", pmod(xxhash64("form"), "n_shards"))
    schema = "lang string, n_shards long, matrix binary"
    models = (
        sharded.groupBy(*shard_keys)
        .applyInArrow(compute_moments, schema)
        .groupBy("lang")
        .applyInArrow(fit, schema)
    )
    models = models.selectExpr(
        "lang", "explode(sequence(0L, n_shards - 1)) AS shard", "matrix"
    )
    output_schema = words.select(
        *keep_cols, lit(None).cast("array<double>").alias("mapped")
    ).schema
    return (
        sharded.groupBy(*shard_keys)
        .cogroup(models.groupBy(*shard_keys))
        .applyInArrow(transform, output_schema)
    )


def _to_count_matrix(entries: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert sparse lists of ``index, count`` entries to a dense matrix with one row per list."""
    entries, matrix = entries.combine_chunks(), np.zeros((len(entries), width))
    indexes, counts = (column.to_numpy() for column in entries.flatten().flatten())
    matrix[entries.value_parent_indices().to_numpy(), indexes] = counts
    return matrix


def _add_intercept(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sqrt_profile_design_matrix(words: pa.Table, width: int) -> np.ndarray:
    return _add_intercept(
        np.sqrt(
            _to_count_matrix(words["profile"], width)
            / words["n_words"].to_numpy()[:, None]
        )
    )


def _vector_design_matrix(words: pa.Table) -> np.ndarray:
    return _add_intercept(
        words["vector"].combine_chunks().flatten().to_numpy().reshape(len(words), -1)
    )


def _second_moments(
    words: pa.Table, design: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    inputs = design(words)
    return (
        inputs.T * np.minimum(words["n_words"].to_numpy() / _MIN_RELIABLE_COUNT, 1)
    ) @ inputs


def _fit_pca_projection(moments: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Return the top principal axes, plus a final intercept row that centres the data. Zero-variance axes are zero."""
    moments = moments / moments[-1, -1]
    mean = moments[-1, :-1]
    axes = np.zeros((len(moments) - 1, n_dimensions))
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    for i, axis in enumerate(eigenvectors.T[eigenvalues > 1e-12][::-1][:n_dimensions]):
        axes[:, i] = axis * np.sign(axis[np.abs(axis).argmax()])
    return np.vstack([axes, -mean @ axes])


def _regression_moments(words: pa.Table, n_tags: int) -> np.ndarray:
    """Compute the second moments of the tag proportions, vectors and intercept over the labelled words."""

    def stack_targets_and_features(rows: pa.Table) -> np.ndarray:
        tag_counts = _to_count_matrix(rows["votes"], n_tags)
        totals = tag_counts.sum(axis=1, keepdims=True)
        return np.column_stack(
            [
                tag_counts / np.maximum(totals, 1),
                _vector_design_matrix(rows) * (totals > 0),
            ]
        )

    return _second_moments(words, stack_targets_and_features)


def _solve_ridge(moments: np.ndarray, n_tags: int) -> np.ndarray:
    gram_matrix = moments[n_tags:, n_tags:]
    return np.linalg.solve(
        gram_matrix + _RIDGE_PENALTY * np.eye(len(gram_matrix)),
        moments[n_tags:, :n_tags],
    )
