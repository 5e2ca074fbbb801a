"""Per-document model inference on the executors.

A *loader* is any picklable function ``(lang, task) -> model``, and a *model* is a function that maps a text to its
:class:`Annotation`. Python only calls the model. Numbering, ids, roots, head lookups and feature columns
are handled by :mod:`wordmill.operators.nested`, so every model yields the same tables.

A run with more than one of the tasks ``pos``, ``morphology`` and ``depparse`` requests the ``words`` task instead,
whose model returns tags, features and arcs in a single call.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordmill.runtime.session import ship_package


class DistantHead(NamedTuple):
    """A dependency head outside its dependent's sentence."""

    word: str
    lemma: str | None
    start_char: int | None
    end_char: int | None


class Word(NamedTuple):
    """An annotated word. ``head`` is a 1-based position in the sentence, or 0 if none; a root has deprel ``root``."""

    form: str
    start_char: int | None = None
    end_char: int | None = None
    lemma: str | None = None
    head: int = 0
    deprel: str | None = None
    upos: str | None = None
    xpos: str | None = None
    feats: str | None = None
    distant_head: DistantHead | None = None


class Span(NamedTuple):
    """An entity mention. Offsets are 0-based, end-exclusive and measured in code points."""

    entity_type: str
    start_char: int
    end_char: int


class Annotation(NamedTuple):
    """Model output for one text. A model may omit fields that the task does not need."""

    sentences: Sequence[Sequence[Word]] = ()
    entities: Sequence[Span] = ()


Model = Callable[[str], Annotation]
Loader = Callable[[str, str], Model]

ALL_WORD_TASKS = "words"

_ANNOTATION_SCHEMA = """
    doc_id string, body string,
    sentences array<array<struct<
        form string, start_char int, end_char int, lemma string, head int, deprel string,
        upos string, xpos string, feats string,
        distant_head struct<word string, lemma string, start_char int, end_char int>>>>,
    entities array<struct<entity_type string, start_char int, end_char int>>"""

# Annotations are far larger than their texts, so emit an output batch after this many input characters.
_CHARS_PER_BATCH = 100_000

# Model cache for this worker process, keyed by run id and then by language and task.
_loaded: dict[str, dict[tuple[str, str], Model]] = {}


def annotate_with_model(
    documents: DataFrame, loader: Loader, task: str, run_id: str
) -> DataFrame:
    """Return one row of ``doc_id, body, sentences, entities`` per document; ``body`` is null without entities.

    Each worker process lazily loads one model per language and task, and caches its models until it sees
    a different ``run_id``.
    """
    ship_package(documents.sparkSession)
    schema = StructType.fromDDL(_ANNOTATION_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _get_model_cache(run_id)
        for batch in _batch_by_chars(batches):
            annotations = []
            for identifier, lang, text in batch:
                if (lang, task) not in models:
                    models[lang, task] = loader(lang, task)
                sentences, entities = models[lang, task](text)
                annotations.append(
                    (identifier, text if entities else None, sentences, entities)
                )
            yield pa.RecordBatch.from_struct_array(pa.array(annotations, row_type))

    return documents.select("identifier", "lang", "text").mapInArrow(annotate, schema)


def _get_model_cache(run_id: str) -> dict[str, Model]:
    if run_id not in _loaded:
        _loaded.clear()
    return _loaded.setdefault(run_id, {})


def _batch_by_chars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[str, str, str]]]:
    buffer, n_chars = [], 0
    for batch in batches:
        for document in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            buffer.append(document)
            n_chars += len(document[-1]) + 1
            if n_chars >= _CHARS_PER_BATCH:
                yield buffer
                buffer, n_chars = [], 0
    if buffer:
        yield buffer
