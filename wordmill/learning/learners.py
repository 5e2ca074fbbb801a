"""The two base learners used by all models, plus shared persistence and evaluation utilities."""

import json
import logging
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import Any, ClassVar, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    ln,
    min_by,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from wordmill.functions.arrays import once
from wordmill.learning.features import feature, feature_array
from wordmill.runtime.joins import can_broadcast, lookup
from wordmill.runtime.session import cached, run_concurrently
from wordmill.runtime.storage import SharedPath, materialize

# These limits bound the classifier size regardless of the amount of training data.
MAX_LABELS = 500
N_FEATURES = 2**15

# Aggregating one task's gradient costs about as much as processing this many examples. The task count that
# balances the two costs is sqrt(n_examples / _GRADIENT_COST).
_GRADIENT_COST = 5_000
# Using more tasks than cores only adds gradients to aggregate, unless partitions become too large to cache easily.
_EXAMPLES_PER_TASK = 500_000

_MIN_PROBABILITY = 1e-40

log = logging.getLogger(__name__)


class Stored:
    """Base class for dataclasses that can be saved and loaded.

    Fields may be DataFrames, logistic regression models, other ``Stored`` instances or JSON-serializable values.
    """

    _kinds: ClassVar[dict[str, type["Stored"]]] = {}

    def __init_subclass__(cls):
        Stored._kinds[cls.__name__] = cls

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write plain values to ``model.json`` and every other field to a subfolder named after it.

        ``model.json`` is written last, so a partially saved model cannot be loaded.
        """
        metadata = {
            "kind": type(self).__name__,
            "values": {},
            "tables": {},
            "regressions": [],
            "parts": [],
        }
        writers = []
        for name, value in (
            (field.name, getattr(self, field.name)) for field in fields(self)
        ):
            if isinstance(value, DataFrame):
                metadata["tables"][name] = value.schema.jsonValue()
                writers.append(partial(value.write.parquet, f"{folder}/{name}"))
            elif isinstance(value, LogisticRegressionModel):
                metadata["regressions"].append(name)
                writers.append(
                    partial(value.write().session(spark).save, f"{folder}/{name}")
                )
            elif isinstance(value, Stored):
                metadata["parts"].append(name)
                writers.append(partial(value.save, spark, f"{folder}/{name}"))
            else:
                metadata["values"][name] = value
        run_concurrently(spark, *writers)
        SharedPath(spark, f"{folder}/model.json").publish(json.dumps(metadata).encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in ``folder``, which must be an instance of this class or a subclass."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"{folder} holds no saved model")
        metadata = json.loads(SharedPath(spark, f"{folder}/model.json").read_bytes())
        model_class = Stored._kinds.get(metadata["kind"])
        field_values = metadata["values"]
        if model_class is None or not issubclass(model_class, cls):
            raise ValueError(
                f"{folder} holds a {metadata['kind']}, not a {cls.__name__}"
            )
        for name, schema in metadata["tables"].items():
            field_values[name] = spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{folder}/{name}"
            )
        field_values |= {
            name: LogisticRegressionModel.load(f"{folder}/{name}")
            for name in metadata["regressions"]
        }
        return model_class(
            **field_values,
            **{
                name: Stored.load(spark, f"{folder}/{name}")
                for name in metadata["parts"]
            },
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return SharedPath(spark, f"{folder}/model.json").exists()

    def saved(self, spark: SparkSession, folder: str) -> Self:
        """Save this model and return a copy reloaded from storage."""
        self.save(spark, folder)
        return self.load(spark, folder)


@dataclass(frozen=True)
class Classifier(Stored):
    """Multinomial logistic regression over string or hashed features, for a closed set of labels.

    Feature hashing gives a fixed number of weights per label, so every feature is used without building a vocabulary.
    """

    labels: list[str]
    regression: LogisticRegressionModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        iterations: int = 15,
        prior_strength: float = 0.3,
        n_features: int = N_FEATURES,
    ) -> Self:
        """Train on rows with ``features``, ``label`` and an optional ``weight``.

        The L2 penalty is inversely proportional to the total example weight.
        """
        examples = (
            examples
            if "weight" in examples.columns
            else examples.withColumn("weight", lit(1))
        )
        label_stats = sorted(
            examples.groupBy("label")
            .agg(count("*"), F.sum("weight"))
            .take(MAX_LABELS + 1)
        )
        if not 1 <= len(label_stats) <= MAX_LABELS:
            raise ValueError(
                f"Training needs examples of between 1 and {MAX_LABELS} different labels"
            )
        labels, row_counts, weights = map(list, zip(*label_stats, strict=True))
        estimator = LogisticRegression(
            featuresCol="vector",
            weightCol="weight",
            family="multinomial",
            maxIter=iterations,
            regParam=prior_strength / sum(weights),
            standardization=False,
        )
        label_index = array_position(lit(labels), col("label")) - 1
        vectors = _hash_features(examples, n_features).select(
            "vector", "weight", label_index.alias("label")
        )
        n_tasks = choose_gradient_task_count(
            sum(row_counts), examples.sparkSession.sparkContext.defaultParallelism
        )
        # Cache the input: MLlib plans it up to four times, and each plan would rerun the upstream shuffles.
        with cached(vectors.repartition(n_tasks)) as train_df:
            return cls(labels, estimator.fit(train_df))

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Replace ``features`` with ``output_col``, which holds the most likely label."""
        scored = self._apply(rows, prediction="prediction")
        label = get(lit(self.labels), col("prediction").cast("int"))
        return scored.withColumn(output_col, label).drop("prediction")

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``probabilities``, an array in the same order as ``labels``."""
        scored = self._apply(rows, probability="probabilities")
        return scored.withColumn(
            "probabilities", once(vector_to_array("probabilities"))
        )

    def log_probability(self, label: str) -> Column:
        """Return the log of a label's entry in ``probabilities``. The result is finite even for unseen labels."""
        probability = (
            col("probabilities")[self.labels.index(label)]
            if label in self.labels
            else lit(0.0)
        )
        return ln(greatest(probability, lit(_MIN_PROBABILITY)))

    def log_odds(self) -> Column:
        """Return the log-odds of the label ``true`` versus ``false``."""
        return self.log_probability("true") - self.log_probability("false")

    def _apply(
        self, rows: DataFrame, prediction: str = "", probability: str = ""
    ) -> DataFrame:
        """Score rows with a dense copy of the model, rebuilt from its coefficients and intercepts.

        MLlib stores coefficients sparsely when many are zero, and then iterates over all of them for every row. A
        freshly fitted model also references its session, which prevents it from being serialized to the executors.
        """
        java_model = self.regression._java_obj
        java_package = rows.sparkSession._jvm.org.apache.spark.ml.classification
        weights = (
            java_model.coefficientMatrix().toDenseColMajor(),
            java_model.interceptVector(),
        )
        dense_model = LogisticRegressionModel(
            java_package.LogisticRegressionModel(
                java_model.uid(), *weights, len(self.labels), True
            )
        )
        dense_model.setFeaturesCol("vector").setRawPredictionCol("").setPredictionCol(
            prediction
        )
        scored = dense_model.setProbabilityCol(probability).transform(
            _hash_features(rows, java_model.numFeatures())
        )
        return scored.drop("features", "vector")


def choose_gradient_task_count(n_examples: int, cores: int) -> int:
    """Return the number of tasks to use for fitting.

    Each task sends a full gradient per iteration, and each iteration waits for the slowest task.
    """
    balanced_task_count = math.ceil(math.sqrt(n_examples / _GRADIENT_COST))
    return min(
        balanced_task_count,
        cores * math.ceil(n_examples / (cores * _EXAMPLES_PER_TASK)),
    )


def _hash_features(rows: DataFrame, n_features: int) -> DataFrame:
    return HashingTF(
        numFeatures=n_features, binary=True, inputCol="features", outputCol="vector"
    ).transform(rows)


@dataclass(frozen=True)
class BackoffTable(Stored):
    """Lookup table of the most frequent label per feature. Predictions use the first template with a known feature.

    The table remains a DataFrame and is applied with joins, so it supports open label sets and any vocabulary size.
    """

    table: DataFrame

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        templates: Sequence[str],
        weights: Column | None = None,
    ) -> Self:
        """Train on rows with a ``label``. ``weights`` is an array column of one weight per template, 1 by default."""
        weights = array_repeat(lit(1), len(templates)) if weights is None else weights
        weighted_features = arrays_zip(
            feature_array(templates).alias("feature"), weights.alias("weight")
        )
        return cls(
            examples.select("label", inline(weighted_features))
            .filter("weight > 0")
            .groupBy("feature", "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("feature")
            .agg(expr("min(struct(-votes, label)).label AS label"))
        )

    def pruned(
        self,
        examples: DataFrame,
        templates: Sequence[str],
        prunable_indices: Sequence[int],
    ) -> Self:
        """Drop entries that have the same label as the next template's entry. Predictions are unchanged.

        ``prunable_indices`` lists the templates whose feature determines the next template's feature, as a word form
        determines its suffix.
        """
        pair_exprs = (
            f"struct({feature(n, templates[n])}, {feature(n + 1, templates[n + 1])})"
            for n in prunable_indices
        )
        backoff_pairs = examples.selectExpr(
            f"inline(array({', '.join(pair_exprs)})) AS (feature, broader)"
        ).distinct()
        table = materialize(self.table, "entries")
        redundant_entries = backoff_pairs.join(
            table.withColumnRenamed("feature", "broader"), "broader"
        )
        return type(self)(
            table.join(redundant_entries, ["feature", "label"], "left_anti")
        )

    def predict(
        self, rows: DataFrame, templates: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the predicted label as ``output_col``, or null if no template yields a known feature."""
        if not can_broadcast(self.table):
            return self._predict_by_case(rows, templates, output_col)
        label_lookup = self.table.selectExpr("feature", "label AS found")
        rows = rows.withColumn(output_col, lit(None).cast("string"))
        for index, template in enumerate(templates):
            keyed = rows.withColumn(
                "feature",
                expr(f"if({output_col} IS NULL, {feature(index, template)}, NULL)"),
            )
            joined = lookup(keyed, label_lookup, ["feature"], salt_by=["doc_key"])
            rows = joined.withColumn(output_col, coalesce(output_col, "found")).drop(
                "feature", "found"
            )
        return rows.withColumn(output_col, once(col(output_col)))

    def _predict_by_case(
        self, rows: DataFrame, templates: Sequence[str], output_col: str
    ) -> DataFrame:
        """Predict once per distinct ``case``, for tables that are too large to broadcast.

        ``case`` is a struct of the columns the templates reference. Input rows are joined on it once, instead of once
        per template, and never carry the features, which are several times larger.
        """
        referenced_cols = [
            name
            for name in rows.columns
            if name in re.findall(r"\w+", " ".join(templates))
        ]
        rows = materialize(rows, "cases").withColumn("case", struct(*referenced_cols))
        predictions = (
            rows.select("case")
            .distinct()
            .select("case", "case.*")
            .select(
                "case", posexplode(feature_array(templates)).alias("rank", "feature")
            )
            .transform(lookup, self.table, ["feature"], "inner", salt_by=["case"])
            .groupBy("case")
            .agg(min_by("label", "rank").alias(output_col))
        )
        return lookup(
            rows, materialize(predictions, "answers"), ["case"], salt_by=["doc_key"]
        ).drop("case")


class LearnedModel(Stored, ABC):
    """Base class for models that label rows and are composed of base learners or other models."""

    # The input columns available at prediction time, and the gold label columns used for evaluation.
    inputs: ClassVar[tuple[str, ...]]
    targets: ClassVar[tuple[str, ...]]

    @classmethod
    @abstractmethod
    def train(cls, examples: DataFrame) -> Self: ...

    @abstractmethod
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``targets`` to rows containing the ``inputs``. Other columns pass through."""

    def metrics(self, predictions: DataFrame) -> DataFrame:
        """Return a single row of metrics. ``predictions`` must have the true labels in the ``gold`` struct."""
        accuracies = [
            f"avg(int({name} <=> gold.{name})) AS {name}_accuracy"
            for name in self.targets
        ]
        return predictions.selectExpr(*accuracies)

    def baseline(self, examples: DataFrame) -> "LearnedModel | None":
        """Return a simpler model trained on the same ``examples`` for comparison, or None if there is no baseline."""
        return None


@dataclass(frozen=True)
class Evaluation:
    model: LearnedModel
    predictions: DataFrame
    scores: dict[str, float | None]


def evaluate(model: LearnedModel, examples: DataFrame) -> Evaluation:
    """Predict and score labelled rows, projecting them to the model's inputs to prevent label leakage."""
    input_df = examples.select(*model.inputs, struct(*model.targets).alias("gold"))
    predictions = materialize(model.predict(input_df), "predictions")
    return Evaluation(model, predictions, model.metrics(predictions).first().asDict())


def train_and_evaluate(
    kind: type[LearnedModel], examples: DataFrame, folder: str
) -> Evaluation:
    """Train on the ``train`` fold, save to ``folder``, and evaluate the reloaded model on the ``test`` fold."""
    spark = examples.sparkSession
    train_df = examples.filter("fold = 'train'")
    test_df = examples.filter("fold = 'test'")
    evaluation = evaluate(kind.train(train_df).saved(spark, folder), test_df)
    if baseline := evaluation.model.baseline(train_df):
        scores = evaluate(baseline, test_df).scores
        evaluation.scores.update(
            {f"baseline_{name}": score for name, score in scores.items()}
        )
    report_scores(spark, folder, kind.__name__, evaluation.scores)
    return evaluation


def report_scores(
    spark: SparkSession, folder: str, name: str, scores: dict[str, Any]
) -> None:
    """Log a model's test scores and write them to ``scores.json`` in the model folder."""
    SharedPath(spark, f"{folder}/scores.json").publish(json.dumps(scores).encode())
    log.info("%s on the test fold: %s", name, scores)
