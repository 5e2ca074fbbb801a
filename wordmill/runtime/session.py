"""Helpers for configuring Spark sessions, running concurrent jobs and shipping this package to Python workers."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wordmill.runtime.storage import SharedPath, create_scratch_folder

_PACKAGE = "wordmill"
_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. No job depends on these settings, so any session will work."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Text expands about 20x when exploded into word rows, so keep text partitions small.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(_PACKAGE).config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply defaults for any session settings that are unset."""
    return changed_settings(
        spark,
        {key: defaults[key] for key in defaults if spark.conf.get(key, None) is None},
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    archive_path = SharedPath(
        spark,
        f"{create_scratch_folder(spark, 'code')}/{_PACKAGE}-{uuid.uuid4().hex}.zip",
    )
    archive_path.publish(buffer.getvalue())
    sc.addPyFile(archive_path.uri)
    _contexts_with_package.add(sc)


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
