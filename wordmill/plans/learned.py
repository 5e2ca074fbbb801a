"""Train the models required by each task and run inference on a raw corpus."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    first,
    sha2,
    sort_array,
    struct,
)

from wordmill import schemas
from wordmill.functions.text import strip_leading_space
from wordmill.learning.entity_spans import SpanRecognizer
from wordmill.learning.features import explode_treebank_words
from wordmill.learning.heldout import (
    build_passage_documents,
    gold_words_with_offsets,
    compute_span_scores,
)
from wordmill.learning.languages import LanguageDetector
from wordmill.learning.learners import Stored
from wordmill.learning.parser import Parser
from wordmill.learning.retokenize import retokenize
from wordmill.learning.sentiment import (
    SentimentClassifier,
    extract_rated_post_features,
    extract_sentiment_features,
)
from wordmill.learning.spanning_trees import TreeParser
from wordmill.learning.spans import (
    EntityRecognizer,
    SentenceSplitter,
    explode_passage_words,
    extract_bio_spans,
)
from wordmill.learning.tag_sequences import SequenceTagger
from wordmill.learning.tokenizer import Tokenizer
from wordmill.learning.vectors import build_tagger_hints
from wordmill.learning.words import Inflector, Tagger, WordAnnotator
from wordmill.operators import results
from wordmill.operators.nested import sentence_arcs
from wordmill.operators.segment import expand_contractions, segment_words
from wordmill.plans.backends import Backend, UnsupportedTaskError
from wordmill.runtime.joins import repartition_if_small
from wordmill.runtime.session import run_concurrently
from wordmill.runtime.storage import materialize
from wordmill.sources.resources import Resources
from wordmill.sources.tables import declared_schema

# Word-level models in execution order. Each name is also the folder the model is saved in.
_WORD_MODELS = ("words", "features", "entities", "parser")
_WORD_MODELS_BY_TASK = {
    "pos": ("words",),
    "morphology": ("words", "features"),
    "depparse": ("words", "parser"),
    "ner": ("entities",),
}

log = logging.getLogger(__name__)


def models_for_tasks(tasks: Sequence[str]) -> list[str]:
    """Return the names of the word-level models required by ``tasks``, in execution order."""
    for task in tasks:
        if task not in _WORD_MODELS_BY_TASK:
            raise UnsupportedTaskError(LearnedBackend.name, task)
    return [
        name
        for name in _WORD_MODELS
        if any(name in _WORD_MODELS_BY_TASK[task] for task in tasks)
    ]


class SavedModels:
    """Lazily loads and caches the models saved in a folder, keyed by name."""

    def __init__(
        self, spark: SparkSession, folder: str, min_language_fit: float | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._changes = (
            {}
            if min_language_fit is None
            else {"languages": {"min_fit": min_language_fit}}
        )
        self._loaded: dict[str, Stored] = {}

    def __getitem__(self, name: str) -> Stored:
        if name not in self._loaded:
            model = Stored.load(self._spark, f"{self._folder}/{name}")
            self._loaded[name] = replace(model, **self._changes.get(name, {}))
        return self._loaded[name]

    def get(self, name: str) -> Stored | None:
        return (
            self[name]
            if Stored.is_saved(self._spark, f"{self._folder}/{name}")
            else None
        )


def train_models(
    treebank: DataFrame,
    tasks: Sequence[str],
    folder: str,
    learn_sentences: bool = False,
    *,
    learn_tokens: bool = False,
    learn_languages: bool = False,
    decode: bool = False,
) -> None:
    """Train the models required by ``tasks`` on a treebank's training fold and save them in ``folder``.

    Training uses the same tokenization as inference: treebank tokens if a tokenizer is saved or being trained, and
    rule-based tokens otherwise. If the folder contains word vectors, the tagger uses them. ``decode`` enables
    sentence-level decoding of tags, trees and mentions, which is more accurate but slower.
    """
    spark = treebank.sparkSession
    models = SavedModels(treebank.sparkSession, folder)
    optional_models = {
        "sentences": learn_sentences,
        "tokens": learn_tokens,
        "languages": learn_languages,
    }
    model_names = models_for_tasks(tasks) + [
        name for name, enabled in optional_models.items() if enabled
    ]
    training = treebank.filter("fold = 'train'").select(
        *declared_schema("treebank").names
    )
    sentences = repartition_if_small(training, "sentence_id")
    sentences = materialize(
        sentences if learn_tokens or models.get("tokens") else retokenize(sentences),
        "treebank",
    )
    words = explode_treebank_words(sentences)

    def train_word_annotator() -> WordAnnotator:
        hints = (
            build_tagger_hints(vectors.suggest_tags(words))
            if (vectors := models.get("vectors"))
            else None
        )
        return WordAnnotator.train(
            words, (SequenceTagger if decode else Tagger).train(words, hints)
        )

    trainers = {
        "tokens": partial(Tokenizer.train, training),
        "languages": partial(LanguageDetector.train, training),
        "sentences": lambda: SentenceSplitter.train(explode_passage_words(sentences)),
        "words": train_word_annotator,
        "features": partial(Inflector.train, words),
        "entities": partial(
            (SpanRecognizer if decode else EntityRecognizer).train, words
        ),
        "parser": partial((TreeParser if decode else Parser).train, words),
    }

    def train_and_save(name: str) -> None:
        trainers[name]().save(spark, f"{folder}/{name}")

    run_concurrently(spark, *(partial(train_and_save, name) for name in model_names))


def train_sentiment(rated_posts: DataFrame, resources: Resources, folder: str) -> None:
    """Train the ``sentiment`` model on the training fold of ``rated_posts`` and save it in ``folder``."""
    model = SentimentClassifier.train(
        extract_rated_post_features(rated_posts.filter("fold = 'train'"), resources)
    )
    model.save(rated_posts.sparkSession, f"{folder}/sentiment")


def evaluate_on_raw_text(
    treebank: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Train the full pipeline, run it on text reconstructed from the test fold, and return predictions and scores.

    Scores come from :func:`compute_span_scores`. They are logged and saved alongside the models.
    """
    spark = treebank.sparkSession
    tasks = ["depparse", "ner"]
    held_out = treebank.filter("fold = 'test'")
    train_models(treebank, tasks, folder, learn_sentences=True)
    backend = LearnedBackend(spark, folder, Resources(spark), learned_sentences=True)
    predictions = materialize(
        backend.labelled_words(build_passage_documents(held_out), tasks), "predictions"
    )
    compute_span_scores(predictions, gold_words_with_offsets(held_out)).write.parquet(
        f"{folder}/scores"
    )
    scores = spark.read.parquet(f"{folder}/scores")
    for score in scores.orderBy("lang", "measure").collect():
        log.info("%s %s: precision %s, recall %s, F1 %s", *score)
    return predictions, scores


class LearnedBackend(Backend):
    """Labels words and documents with the models saved in ``folder``.

    Sentence splitting is rule-based unless ``learned_sentences`` is set. A saved tokenizer, if present, is used for
    tokenization, and a saved language detector overrides document languages. Each model is loaded lazily, once per
    run, and broadcast to the executors.
    """

    name = "learned"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        resources: Resources,
        split_contractions: bool = False,
        learned_sentences: bool = False,
        min_language_fit: float | None = None,
    ):
        self.resources = resources
        self.split_contractions = split_contractions
        self.learned_sentences = learned_sentences
        self.models = SavedModels(spark, folder, min_language_fit)

    @property
    def detector(self) -> LanguageDetector | None:
        return self.models.get("languages")

    def labelled_words(self, documents: DataFrame, tasks: Sequence[str]) -> DataFrame:
        """Tokenize the documents and add predictions from the models required by ``tasks``."""
        return self._labelled(self._segment(documents), tasks)

    def annotate_words(
        self, words: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Build the word-level tables for a pre-tokenized corpus."""
        words = self._labelled(words, tasks)
        return results.word_tables(
            _build_arcs(words) if "depparse" in tasks else words, tasks
        )

    def _segment(self, documents: DataFrame) -> DataFrame:
        tokenizer = self.models.get("tokens")
        splitter = self.models["sentences"] if self.learned_sentences else None
        if tokenizer:
            return (
                splitter.split(tokenizer.segment(documents))
                if splitter
                else tokenizer.segment(documents)
            )
        return (
            splitter.segment(documents)
            if splitter
            else segment_words(documents, self.resources)
        )

    def _labelled(self, words: DataFrame, tasks: Sequence[str]) -> DataFrame:
        if self.split_contractions and "ner" not in tasks:
            words = expand_contractions(words, self.resources)
        unused_cols = ["token_num", "opens_sentence", "space_after", "expanded"]
        words = words.drop(*unused_cols, *([] if "ner" in tasks else ["piece"]))
        for name in models_for_tasks(tasks):
            words = (
                self.models[name]
                .predict(words)
                .select(*words.columns, *self.models[name].targets)
            )
        return words

    def _word_tables(
        self, documents: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        return self.annotate_words(self._segment(documents), tasks)

    def _other_table(self, documents: DataFrame, task: str) -> DataFrame:
        if task != "sentiment":
            return results.entity_table(
                _extract_mentions(self.labelled_words(documents, [task]))
            )
        hashed = documents.withColumn("text_sha256", sha2("text", 256))
        features = extract_sentiment_features(
            hashed, self.resources, fixed_by_key=["identifier", "text_sha256"]
        )
        predictions = (
            self.models["sentiment"]
            .predict(features)
            .withColumnRenamed("sentiment", "label")
        )
        return results.conform_to_schema(predictions, schemas.LEARNED_SENTIMENT)


def _extract_mentions(words: DataFrame) -> DataFrame:
    pieces = sort_array(collect_list(struct("word_num", "piece"))).piece
    return extract_bio_spans(
        words,
        "entity_tag",
        first("identifier").alias("identifier"),
        strip_leading_space(concat_ws("", pieces)).alias("text"),
        F.min("start_char").alias("start_char"),
        F.max("end_char").alias("end_char"),
    )


def _build_arcs(words: DataFrame) -> DataFrame:
    label_cols = [
        name
        for name in ("lemma", "upos", "xpos", "feats", "deprel")
        if name in words.columns
    ]
    form = col("word").alias("form")
    head = col("head").cast("int").alias("head")
    word_struct = struct(
        col("word_num").alias("position"),
        form,
        head,
        "start_char",
        "end_char",
        *label_cols,
    )
    sorted_words = sort_array(collect_list(word_struct)).alias("words")
    document_cols = [
        name for name in ("identifier", "text_sha256", "lang") if name in words.columns
    ]
    return sentence_arcs(
        words.groupBy("doc_key", "sentence_num", *document_cols).agg(sorted_words)
    )
