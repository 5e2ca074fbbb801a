"""Weakly supervised quality classifier: a linear model over hashed features, trained without manual labels."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, pmod, xxhash64

from wordmill.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    prepare_text_workers,
    iter_text_slices,
)
from wordmill.llm.columns import NON_WHITESPACE_PATTERN, unwrap_rows, wrap_rows
from wordmill.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    TextProfile,
    apply_labellers,
    sigmoid,
)
from wordmill.runtime.joins import repartition_if_small

_HASH_RANGE = 1 << 62
_MAX_SHAPE_LENGTH = 12
_EXAMPLES_SCHEMA = "draw long, good double, slots array<int>, shares array<float>"
_L2_PENALTY = 0.02
_NEWTON_STEPS, _GRADIENT_STEPS = 8, 10


@dataclass(frozen=True)
class QualityModel:
    """Model fitted by :func:`fit_quality_model`. ``accuracies`` holds the label model's estimate for each labeller."""

    accuracies: dict[str, float]
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, using all its words. Null or blank text scores 0."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self._score(TextProfile(texts[row_slice]))
                        for row_slice in iter_text_slices(texts)
                    ]
                )
            )

        return predict_quality(text)

    def _score(self, profile: TextProfile) -> np.ndarray:
        word_scores = sum(
            self.weights[indices]
            for indices in _hash_features(profile, len(self.weights))
        )
        return np.where(
            profile.words.counts > 0,
            sigmoid(profile.mean(word_scores) + self.intercept),
            0.0,
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    *,
    sample_size: int = 8_000,
    n_features: int = 8_192,
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on an unlabelled corpus using weak supervision.

    The ``labellers`` vote on every text. Only the count of each vote pattern is collected to the driver (at most
    ``3 ** len(labellers)`` rows), and expectation-maximisation estimates each labeller's error rates from these
    counts. The posteriors then serve as soft labels for a logistic regression on ``n_features`` hashed word, word
    shape and repetition features. The regression is trained on at most ``sample_size`` distinct texts, sampled by
    hash, so no more than ``sample_size * n_features`` feature values are collected.

    Null and blank texts are excluded. Duplicate texts all contribute votes, but are deduplicated to train the
    scorer. If the corpus contains no words, the model scores every non-blank text 0.5.
    """
    spark = docs.sparkSession
    prepare_text_workers(spark)
    texts = docs.select(col(text_column).alias("text")).filter(
        col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    patterns = repartition_if_small(texts).mapInArrow(
        partial(_label_batches, labellers=labellers), "votes binary"
    )
    patterns = patterns.groupBy("votes").count().toArrow().sort_by("votes")
    votes = to_byte_buffer(patterns["votes"].combine_chunks())[0]
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(votes.reshape(-1, len(labellers)), counts)
    accuracies = {
        labeller.name: float(value)
        for labeller, value in zip(labellers, label_model.accuracies, strict=True)
    }
    if not len(counts):
        return QualityModel(accuracies, np.zeros(n_features), 0.0)

    build_examples = partial(
        _describe, labellers=labellers, labels=label_model, n_features=n_features
    )
    examples = (
        _sample(texts, sample_size, int(counts.sum()))
        .mapInArrow(build_examples, _EXAMPLES_SCHEMA)
        .toArrow()
    )
    return QualityModel(
        accuracies,
        *_fit_scorer(
            examples.sort_by("draw").combine_chunks().to_batches()[0], n_features
        ),
    )


def classify_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` (score at least ``threshold``). Fit a model on ``docs`` if none is given.

    Null or blank text scores 0. Identical texts get identical scores, and empty input returns no rows.
    """
    prepare_text_workers(docs.sparkSession)
    model = model or fit_quality_model(docs, text_column=text_column)
    scored = repartition_if_small(wrap_rows(docs)).withColumn(
        "score", model.score(col("row")[text_column])
    )
    return unwrap_rows(
        scored, quality_score=col("score"), kept=col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`classify_quality` marks as ``kept``, with their original columns unchanged."""
    classified = classify_quality(
        wrap_rows(docs, text=col(text_column)), model, threshold=threshold
    )
    return unwrap_rows(classified.filter("kept"))


def _sample(texts: DataFrame, sample_size: int, n_texts: int) -> DataFrame:
    """Return a bottom-k sample: the distinct texts with the smallest hash (``draw``).

    Only hashes in a range expected to hold twice the sample size are sorted. The range is widened if too few remain
    after deduplication.
    """
    hashed_texts = texts.withColumn("draw", pmod(xxhash64("text"), _HASH_RANGE))
    search_limit = hash_cutoff = min(
        2 * sample_size * _HASH_RANGE // n_texts, _HASH_RANGE
    )
    while n_texts > sample_size:
        smallest_hashes = (
            hashed_texts.select("draw")
            .filter(col("draw") <= search_limit)
            .distinct()
            .orderBy("draw")
            .limit(sample_size)
        )
        n_found, hash_cutoff = smallest_hashes.agg(count("*"), F.max("draw")).first()
        if n_found == sample_size or search_limit == _HASH_RANGE:
            break
        search_limit = min(16 * search_limit, _HASH_RANGE)
    return hashed_texts.filter(col("draw") <= hash_cutoff).distinct()


def _fit_scorer(examples: pa.RecordBatch, n_features: int) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression with Newton-CG and return its weights and intercept."""
    soft_labels = examples["good"].to_numpy()
    row_lengths = examples["slots"].value_lengths().to_numpy()
    indices, values = (
        examples[name].flatten().to_numpy() for name in ("slots", "shares")
    )
    indices, row_offsets = indices.astype(np.intp), lengths_to_offsets(row_lengths)[:-1]

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[indices] * values, row_offsets) + weights[-1]

    def multiply_transpose(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(indices, np.repeat(vector, row_lengths) * values, n_features),
            vector.sum(),
        )

    weights = np.zeros(n_features + 1)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(compute_logits(weights))
        direction = residual = (
            multiply_transpose(soft_labels - predicted) - _L2_PENALTY * weights
        )
        for _ in range(_GRADIENT_STEPS):
            if (residual_norm_sq := residual @ residual) < 1e-9:
                break
            hessian_product = (
                multiply_transpose(
                    predicted * (1 - predicted) * compute_logits(direction)
                )
                + _L2_PENALTY * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            weights, residual = (
                weights + step_size * direction,
                residual - step_size * hessian_product,
            )
            direction = residual + residual @ residual / residual_norm_sq * direction
    return weights[:-1], float(weights[-1])


def _hash_features(profile: TextProfile, n_features: int) -> list[np.ndarray]:
    """Return three hashed features per word: the word, its shape and the log-bucketed distance to its previous use."""
    vocabulary = profile.vocabulary
    word_hashes = (
        vocabulary.hash_runs(np.arange(len(vocabulary)), 1, seed=0) % n_features
    )
    shapes = (
        profile.classes.astype(np.int64) << 4
        | np.minimum(profile.lengths, _MAX_SHAPE_LENGTH) // 3
    )
    recency = np.frexp(profile.gaps)[1]
    return [
        word_hashes[profile.codes],
        _multiplicative_hash(shapes, 1, n_features),
        _multiplicative_hash(recency, 2, n_features),
    ]


def _multiplicative_hash(
    values: np.ndarray, namespace: int, n_features: int
) -> np.ndarray:
    """Map small integers to feature indices using multiplicative hashing."""
    table = (
        np.arange(values.max(initial=0) + 1, dtype=np.uint64) + (namespace << 20)
    ) * np.uint64(0x9E37_79B9_7F4A_7C15)
    return ((table >> 32) % n_features)[values]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def _label_batches(
    batches: Iterator[pa.RecordBatch], labellers: Sequence[Labeller]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        votes = apply_labellers(TextProfile(batch["text"]), labellers)
        packed_votes = from_byte_buffer(
            votes.ravel(), np.arange(len(votes) + 1) * len(labellers)
        )
        yield pa.record_batch({"votes": packed_votes.cast(pa.binary())})


def _describe(
    batches: Iterator[pa.RecordBatch],
    labellers: Sequence[Labeller],
    labels: LabelModel,
    n_features: int,
) -> Iterator[pa.RecordBatch]:
    """Yield training examples: each text's soft label and its sparse feature counts, normalised by word count."""
    for batch in _slice_batches(batches):
        profile = TextProfile(batch["text"])
        word_counts = profile.words.counts
        row_starts = np.repeat(
            np.arange(len(word_counts), dtype=np.uint64) * n_features, word_counts
        )
        flat_indices = np.concatenate(
            [row_starts + indices for indices in _hash_features(profile, n_features)]
        )
        flat_indices, feature_counts = np.unique(
            flat_indices.view(np.int64), return_counts=True
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(word_counts) + 1) * n_features
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "good": labels.posterior(apply_labellers(profile, labellers)),
                "slots": pa.ListArray.from_arrays(
                    offsets, (flat_indices % n_features).astype(np.int32)
                ),
                "shares": pa.ListArray.from_arrays(
                    offsets,
                    (feature_counts / word_counts[flat_indices // n_features]).astype(
                        np.float32
                    ),
                ),
            }
        )
