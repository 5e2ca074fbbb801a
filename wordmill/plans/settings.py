"""Run configuration: the document source, the tasks to run and the output destination."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from wordmill.operators.models import Loader
from wordmill.schemas import TASKS
from wordmill.sources.catalog import validate_name, validate_write_mode
from wordmill.sources.resources import Resources

BACKENDS_WITH_RESOURCES = ("rules", "detected", "learned")
BACKENDS = (*BACKENDS_WITH_RESOURCES, "custom", "spacy", "stanza")


@dataclass(frozen=True)
class Source:
    """A source table of documents. Its ``name`` is used as the prefix for result table names.

    Without a ``path``, the source is the catalog table ``name``, optionally qualified by ``namespace``. With a path,
    ``format`` is ``csv`` for a folder of CSV files with headers, or any other format that Spark can load with
    ``options``. ``language_column`` names the column that holds each document's language.
    """

    name: str
    id_column: str
    text_column: str
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    namespace: str | None = None
    language_column: str | None = None

    def __post_init__(self):
        validate_name(self.name, "source")
        if self.namespace is not None:
            for part in self.namespace.split("."):
                validate_name(part, "source namespace")


@dataclass(frozen=True)
class RunSettings:
    """Settings for a run, validated on construction.

    The ``rules``, ``detected`` and ``learned`` backends accept ``resources`` (a folder or :class:`Resources`) and
    default to the installed language pack. Their ``model`` is a folder of saved models: ``rules`` loads only the
    tokenizer, and ``detected`` loads the language detector plus the tokenizer, if present. For ``custom``, ``model`` is
    a loader; for ``spacy`` and ``stanza``, it is an optional package name. ``learned_sentences`` enables model-based
    sentence boundary detection. ``min_language_fit`` overrides the detector's saved threshold for ``und``.

    Result tables are written in ``table_format`` to ``namespace`` in ``catalog``, which defaults to the current
    catalog. ``location`` is the storage path for a newly created namespace.
    """

    source: Source
    tasks: Sequence[str]
    namespace: str
    location: str | None = None
    backend: str = "rules"
    language: str = "en"
    resources: str | Resources | None = None
    model: str | Loader | None = None
    split_contractions: bool = False
    learned_sentences: bool = False
    write_mode: str = "append"
    catalog: str | None = None
    table_format: str = "parquet"
    min_language_fit: float | None = None

    def __post_init__(self):
        if isinstance(self.tasks, str) or not self.tasks:
            raise ValueError(
                f"Give a list of at least one task out of {', '.join(TASKS)}"
            )
        for task in self.tasks:
            if task not in TASKS:
                raise ValueError(
                    f"Unknown task {task!r}; choose from {', '.join(TASKS)}"
                )
        if self.backend not in BACKENDS:
            raise ValueError(
                f"Choose exactly one backend out of {', '.join(BACKENDS)}, not {self.backend!r}"
            )
        if self.split_contractions and self.backend not in BACKENDS_WITH_RESOURCES:
            raise ValueError(
                f"The {self.backend} backend leaves contractions to its model"
            )
        if self.learned_sentences and self.backend != "learned":
            raise ValueError("Only the learned backend has learned sentence borders")
        if self.backend in ("detected", "learned", "custom") and self.model is None:
            raise ValueError(f"The {self.backend} backend needs a model")
        if not 0 <= (self.min_language_fit or 0) <= 1:
            raise ValueError("The least fit of a language must lie between 0 and 1")
        if not self.language:
            raise ValueError("The language must not be empty")
        validate_name(self.namespace, "namespace")
        validate_write_mode(self.write_mode)
