"""Pluggable annotation backends. Each transforms documents into one result table per task."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wordmill.learning.languages import LanguageDetector
from wordmill.learning.tokenizer import Tokenizer
from wordmill.operators import flat, nested, results
from wordmill.operators.dependencies import attach_heads
from wordmill.operators.entities import find_mentions
from wordmill.operators.models import ALL_WORD_TASKS, Loader, annotate_with_model
from wordmill.operators.segment import expand_contractions, segment_words
from wordmill.operators.sentiment import score_documents, score_stored_words
from wordmill.operators.tagging import tag_words
from wordmill.sources.resources import Resources


class UnsupportedTaskError(ValueError):
    """Raised when a backend does not support the requested task."""

    def __init__(self, backend: str, task: str):
        super().__init__(f"The {backend} backend cannot do the task {task!r}")


class Backend(ABC):
    """Base class for backends. ``name`` is used in result table names; a ``detector`` overrides document languages."""

    name: str
    detector: LanguageDetector | None = None

    def annotate(self, documents: DataFrame, task: str) -> DataFrame:
        return self.annotate_all(documents, [task])[task]

    def annotate_all(
        self, documents: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Return the result table for each task. Word-level tables are projected from a single annotation pass."""
        return self.annotate_labelled(
            self.detector.label(documents) if self.detector else documents, tasks
        )

    def annotate_labelled(
        self, documents: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Like :meth:`annotate_all`, but assume the ``detector``, if any, has already labelled the documents."""
        tables = {
            task: self._other_table(documents, task)
            for task in tasks
            if task not in results.WORD_TASKS
        }
        word_tasks = [task for task in results.WORD_TASKS if task in tasks]
        return tables | (self._word_tables(documents, word_tasks) if word_tasks else {})

    @abstractmethod
    def _word_tables(
        self, documents: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]: ...

    @abstractmethod
    def _other_table(self, documents: DataFrame, task: str) -> DataFrame: ...


@dataclass(frozen=True)
class RulesBackend(Backend):
    """Lexicon- and rule-based backend. Runs entirely in the JVM unless an optional model is supplied.

    A ``detector`` infers each document's language from its text. A ``tokenizer`` applies only to word-level tables;
    NER and sentiment still use rule-based tokenization, because their lexicons are tokenized that way.
    """

    resources: Resources
    split_contractions: bool = False
    name: str = "rules"
    tokenizer: Tokenizer | None = None
    detector: LanguageDetector | None = None

    def annotate_labelled(
        self, documents: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Build the result tables, reusing materialized annotations for sentiment if they use rule-based tokens."""
        word_tasks = [task for task in results.WORD_TASKS if task in tasks]
        if (
            "sentiment" not in tasks
            or len(word_tasks) < 2
            or self.tokenizer
            or self.split_contractions
        ):
            return super().annotate_labelled(documents, tasks)
        other_tasks = [task for task in tasks if task not in ("sentiment", *word_tasks)]
        tables = super().annotate_labelled(documents, other_tasks)
        # Fail fast on a missing polarity lexicon, before annotating the corpus.
        self.resources.table("polarity")
        words = results.store_annotation(
            self._annotated(self._segment(documents), word_tasks), word_tasks, "doc_key"
        )
        tables["sentiment"] = results.sentiment_table(
            score_stored_words(words, documents, self.resources)
        )
        return tables | results.project_word_tables(words, word_tasks)

    def tagged_words(self, documents: DataFrame) -> DataFrame:
        return self._tagged(self._segment(documents))

    def annotate_words(
        self, words: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Build the word-level tables for a pre-tokenized corpus."""
        return results.word_tables(self._annotated(words, tasks), tasks)

    def _annotated(self, words: DataFrame, tasks: Sequence[str]) -> DataFrame:
        tagged = self._tagged(words)
        return attach_heads(tagged) if "depparse" in tasks else tagged

    def _segment(self, documents: DataFrame) -> DataFrame:
        return (
            self.tokenizer.segment(documents)
            if self.tokenizer
            else segment_words(documents, self.resources)
        )

    def _tagged(self, words: DataFrame) -> DataFrame:
        expanded = (
            expand_contractions(words, self.resources)
            if self.split_contractions
            else words
        )
        return tag_words(expanded, self.resources)

    def _word_tables(
        self, documents: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        return self.annotate_words(self._segment(documents), tasks)

    def _other_table(self, documents: DataFrame, task: str) -> DataFrame:
        match task:
            case "ner":
                return results.entity_table(find_mentions(documents, self.resources))
            case "sentiment":
                return results.sentiment_table(
                    score_documents(documents, self.resources)
                )
        raise UnsupportedTaskError(self.name, task)


@dataclass(frozen=True)
class ModelBackend(Backend):
    """Runs a Python model per document. ``first_feature_only`` truncates feature values like ``Int,Rel`` to ``Int``."""

    loader: Loader
    name: str = "custom"
    first_feature_only: bool = False
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex, init=False)

    def _word_tables(
        self, documents: DataFrame, tasks: Sequence[str]
    ) -> dict[str, DataFrame]:
        docs = annotate_with_model(
            documents,
            self.loader,
            tasks[0] if len(tasks) == 1 else ALL_WORD_TASKS,
            self.run_id,
        )
        words = (
            nested.explode_arcs(docs)
            if "depparse" in tasks
            else nested.explode_words(docs)
        )
        return results.word_tables(words, tasks, self.first_feature_only)

    def _other_table(self, documents: DataFrame, task: str) -> DataFrame:
        if task != "ner":
            raise UnsupportedTaskError(self.name, task)
        return nested_table(
            annotate_with_model(documents, self.loader, task, self.run_id), task
        )


def nested_table(
    docs: DataFrame, task: str, first_feature_only: bool = False
) -> DataFrame:
    """Build a task's result table from nested (per-sentence) annotator output."""
    match task:
        case "ner":
            return results.entity_table(nested.explode_mentions(docs))
        case "pos":
            return results.part_of_speech_table(nested.explode_words(docs))
        case "depparse":
            return results.depparse_table(nested.explode_arcs(docs))
        case "morphology":
            return results.morphology_table(
                nested.explode_words(docs), first_feature_only
            )
    raise UnsupportedTaskError("nested", task)


def flat_table(tokens: DataFrame, task: str) -> DataFrame:
    """Build a task's result table from flat (per-token) annotator output."""
    match task:
        case "ner":
            return results.entity_table(flat.assemble_mentions(tokens))
        case "pos":
            return results.part_of_speech_table(
                flat.number_tokens(tokens, ["lemma", "upos", "xpos"])
            )
        case "depparse":
            return results.depparse_table(flat.resolve_heads(tokens))
        case "morphology":
            return results.morphology_table(
                flat.number_tokens(tokens, ["lemma", "feats"]), first_only=True
            )
    raise UnsupportedTaskError("flat", task)
