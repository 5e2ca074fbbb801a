"""A trainable document-level sentiment classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, first, when

from wordmill.learning.features import feature_array
from wordmill.learning.learners import Classifier, LearnedModel
from wordmill.operators.documents import drop_null_text
from wordmill.operators.segment import segment_words
from wordmill.operators.sentiment import with_negation, with_polarity
from wordmill.runtime.storage import materialize
from wordmill.sources.resources import Resources


def extract_sentiment_features(
    documents: DataFrame, resources: Resources, fixed_by_key: Sequence[str] = ()
) -> DataFrame:
    """Replace each document's ``text`` with the classifier inputs: ``terms``, polarity counts and total ``score``.

    Terms are the distinct lowercased words, with negated words treated as separate terms. The ``fixed_by_key``
    columns must be constant per ``doc_key``. They are kept only on each document's first word, to reduce the amount
    of data in the two word-level sorts.
    """
    words = segment_words(documents, resources, keep_empty=True)
    first_word_cols = {
        name: when(expr("coalesce(token_num, 1) = 1"), col(name))
        for name in fixed_by_key
    }
    scored = with_negation(with_polarity(words.withColumns(first_word_cols), resources))
    return scored.groupBy(
        *(
            column
            for column in documents.columns
            if column not in ("text", *fixed_by_key)
        )
    ).agg(
        *(first(name, ignorenulls=True).alias(name) for name in fixed_by_key),
        expr("collect_set(concat(lang, if(negated, ' not ', ' '), form)) AS terms"),
        expr("count_if(score > 0) AS n_positive"),
        expr("count_if(score < 0) AS n_negative"),
        F.sum("score").alias("score"),
    )


def extract_rated_post_features(
    rated_posts: DataFrame, resources: Resources
) -> DataFrame:
    """Run :func:`extract_sentiment_features` on rated posts with non-null text, using ``rating_id`` as ``doc_key``."""
    documents = rated_posts.withColumnsRenamed(
        {"rating_id": "doc_key", "message": "text"}
    )
    return materialize(
        extract_sentiment_features(drop_null_text(documents), resources), "evidence"
    )


@dataclass(frozen=True)
class SentimentClassifier(LearnedModel):
    """Predicts ``sentiment`` from the output of :func:`extract_sentiment_features`.

    The polarity lexicon works well with little training data, and term features cover sentiment words that it lacks.
    """

    classifier: Classifier

    inputs = ("doc_key", "terms", "n_positive", "n_negative", "score")
    targets = ("sentiment",)

    _TEMPLATES = (
        *(f"string(score > {threshold})" for threshold in range(-4, 4)),
        *(
            f"string(n_positive - n_negative > {threshold})"
            for threshold in range(-2, 2)
        ),
        "string(least(n_positive, 3)), string(least(n_negative, 3))",
    )

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        train_df = cls._describe(examples.filter("sentiment IS NOT NULL"))
        return cls(
            Classifier.train(
                train_df.selectExpr("features", "sentiment AS label"), prior_strength=10
            )
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.classifier.predict(self._describe(rows), "sentiment")

    def metrics(self, predictions: DataFrame) -> DataFrame:
        return super().metrics(predictions.filter("gold.sentiment IS NOT NULL"))

    @classmethod
    def _describe(cls, df: DataFrame) -> DataFrame:
        return df.withColumn("features", concat("terms", feature_array(cls._TEMPLATES)))
