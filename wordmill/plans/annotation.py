"""Annotation pipeline: read a source, clean it, annotate it and write one table per task."""

import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wordmill.operators.documents import (
    clean_documents,
    rejected_rows,
    select_csv_documents,
    select_documents,
)
from wordmill.operators.loaders import load_spacy, load_stanza
from wordmill.plans.backends import (
    Backend,
    ModelBackend,
    RulesBackend,
    flat_table,
    nested_table,
)
from wordmill.plans.learned import LearnedBackend, SavedModels
from wordmill.plans.settings import BACKENDS_WITH_RESOURCES, RunSettings, Source
from wordmill.runtime.joins import (
    partition_by,
    scoped_shuffle_sizing,
    repartition_if_small,
)
from wordmill.runtime.session import cached, run_concurrently
from wordmill.schemas import TASKS
from wordmill.sources.catalog import Namespace, validate_name
from wordmill.sources.csv_files import read_records
from wordmill.sources.resources import Resources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. ``tables`` and ``rows_written`` are keyed by task."""

    namespace: Namespace
    documents_read: int
    tables: dict[str, str]
    rows_written: dict[str, int]
    rows_set_aside: int = 0

    def read(self, task: str) -> DataFrame:
        """Read the task's output table, including rows from earlier runs."""
        return self.namespace.read(self.tables[task])

    def __str__(self) -> str:
        full_names = {
            task: self.namespace.full_name(table) for task, table in self.tables.items()
        }
        written = ", ".join(
            f"{self.rows_written[task]} rows to {name}"
            for task, name in full_names.items()
        )
        return f"Read {self.documents_read} documents, set {self.rows_set_aside} rows aside, wrote {written}"


def run(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Run each task on the source and write its results to ``<source>_<backend>_<task suffix>``.

    Rejected rows, records and files are written to ``<source>_<backend>_set_aside`` with a rejection reason. All query
    plans are built up front, so a missing source, column, resource, catalog or format fails the run before any write.
    """
    backend = make_backend(spark, settings)
    rows = read_source(spark, settings.source)
    language = None if settings.source.language_column else settings.language
    documents = (
        backend.detector.clean_and_label(rows)
        if backend.detector
        else clean_documents(rows, language)
    )
    target = Namespace(
        spark,
        settings.namespace,
        settings.location,
        settings.catalog,
        settings.table_format,
    )
    tables = {
        task: TASKS[task].table_name(settings.source.name, backend.name)
        for task in settings.tasks
    }
    write = partial(target.write, mode=settings.write_mode)
    write_rejected = partial(
        write, rejected_rows(rows), f"{settings.source.name}_{backend.name}_set_aside"
    )

    def build_writers(df: DataFrame) -> list[Callable[[], int]]:
        results = backend.annotate_labelled(df, list(tables))
        return [
            write_rejected,
            *(partial(write, results[task], name) for task, name in tables.items()),
        ]

    with scoped_shuffle_sizing(documents):
        if len(tables) == 1:
            observation = Observation()
            counts = run_concurrently(
                spark,
                *build_writers(documents.observe(observation, count("*").alias("n"))),
            )
            n_documents = (
                _observed_count(observation) if counts[-1] else None
            ) or documents.count()
        else:
            with cached(partition_by(documents, "doc_key")) as cached_documents:
                writers = build_writers(cached_documents)
                n_documents = cached_documents.count()
                counts = run_concurrently(spark, *writers)
    return _log_report(
        RunReport(
            target,
            n_documents,
            tables,
            dict(zip(tables, counts[1:], strict=True)),
            counts[0],
        )
    )


def import_nested(
    docs: DataFrame, name: str, tasks: Sequence[str], target: Namespace
) -> RunReport:
    """Append existing nested (per-sentence) annotator output to ``<name>_nested_<suffix>``."""
    return write_tasks(
        docs,
        partial(nested_table, repartition_if_small(docs, "doc_id")),
        name,
        "nested",
        tasks,
        target,
    )


def import_flat(
    tokens: DataFrame, name: str, tasks: Sequence[str], target: Namespace
) -> RunReport:
    """Append existing flat (per-token) annotator output to ``<name>_flat_<suffix>``."""
    return write_tasks(
        tokens.select("doc_id").distinct(),
        partial(flat_table, tokens),
        name,
        "flat",
        tasks,
        target,
    )


def write_tasks(
    documents: DataFrame,
    build_result: Callable[[str], DataFrame],
    name: str,
    backend: str,
    tasks: Sequence[str],
    target: Namespace,
) -> RunReport:
    """Append ``build_result(task)`` to each task's table and count ``documents``. Assumes the input is clean."""
    results = {task: build_result(task) for task in tasks}
    tables = {
        task: TASKS[task].table_name(validate_name(name, "source"), backend)
        for task in results
    }
    writers = [
        partial(target.write, results[task], table) for task, table in tables.items()
    ]
    n_documents, *counts = run_concurrently(target.spark, documents.count, *writers)
    return _log_report(
        RunReport(target, n_documents, tables, dict(zip(tables, counts, strict=True)))
    )


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read all source rows into the schema described in :func:`wordmill.operators.documents.select_documents`."""
    columns = (source.id_column, source.text_column, source.language_column)
    if source.path is None:
        return select_documents(
            spark.table(".".join(filter(None, [source.namespace, source.name]))),
            *columns,
        )
    if source.format == "csv":
        return select_csv_documents(read_records(spark, source.path), *columns)
    return select_documents(
        spark.read.load(source.path, source.format, **source.options), *columns
    )


def make_backend(spark: SparkSession, settings: RunSettings) -> Backend:
    resources = settings.resources
    model = settings.model
    if isinstance(resources, str):
        resources = Resources(spark, resources)
    elif resources is None and settings.backend in BACKENDS_WITH_RESOURCES:
        resources = Resources.installed(spark)
    match settings.backend:
        case "rules" if model is None:
            return RulesBackend(resources, settings.split_contractions)
        case "rules" | "detected" as name:
            models = SavedModels(spark, model, settings.min_language_fit)
            detector = models["languages"] if name == "detected" else None
            tokenizer = models.get("tokens") if detector else models["tokens"]
            return RulesBackend(
                resources, settings.split_contractions, name, tokenizer, detector
            )
        case "learned":
            options = (
                settings.split_contractions,
                settings.learned_sentences,
                settings.min_language_fit,
            )
            return LearnedBackend(spark, model, resources, *options)
        case "spacy":
            return ModelBackend(
                partial(load_spacy, package=model), "spacy", first_feature_only=True
            )
        case "stanza":
            return ModelBackend(partial(load_stanza, package=model), "stanza")
    return ModelBackend(
        pkgutil.resolve_name(model) if isinstance(model, str) else model
    )


def _observed_count(observation: Observation) -> int | None:
    """Return the observed count, or None if Spark pruned the observation because the first job's result was empty."""
    try:
        return observation.get["n"]
    except Py4JJavaError:
        return None


def _log_report(report: RunReport) -> RunReport:
    log.info("%s", report)
    return report
