"""Incremental jobs: resume an interrupted run, append new documents and upsert edited ones.

Annotation is the expensive step, so each job avoids reprocessing documents. State is kept in a
:class:`CommittedFolder`, which commits results and progress metadata atomically.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wordmill.operators.documents import is_too_long, unique_documents
from wordmill.runtime.joins import partition_by
from wordmill.runtime.session import cached
from wordmill.runtime.storage import materialize
from wordmill.sources.commits import CommittedFolder

Annotate = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


class RunStoppedError(Exception):
    """Raised when a run is asked to stop. Committed chunks are preserved and the next run resumes after them."""


class ChunkedRun:
    """A resumable run that commits its results one chunk at a time and can be stopped at any point.

    Commit 0 stores the documents, partitioned by chunk; commit ``n`` holds the results of chunk ``n``.
    """

    def __init__(self, store: CommittedFolder, annotate: Annotate):
        self.store = store
        self.annotate = annotate

    def divide(self, documents: DataFrame, n_chunks: int) -> None:
        """Store the documents in hash-partitioned chunks, unless already stored. The source is read only once."""
        if n_chunks < 1:
            raise ValueError("A run needs at least one chunk")
        if 0 not in self.store.commits():
            with self.store.transaction(0) as txn:
                txn.commit.notes["n_chunks"] = n_chunks
                chunk = pmod(xxhash64("doc_key"), n_chunks) + 1
                txn.write(
                    "documents",
                    documents.withColumn("chunk", chunk),
                    partition_by=["chunk"],
                )

    def pending_chunks(self) -> list[int]:
        commits = self.store.commits()
        if 0 not in commits:
            raise FileNotFoundError(
                f"{self.store.root} holds no run; divide the documents first"
            )
        return [
            chunk
            for chunk in range(1, commits[0].notes["n_chunks"] + 1)
            if chunk not in commits
        ]

    def work(self, may_commit: Callable[[int], bool] = lambda chunk: True) -> list[int]:
        """Annotate and commit the pending chunks, and return their numbers.

        ``may_commit`` is called between writing and committing each chunk; False raises :class:`RunStoppedError`.
        """
        pending = self.pending_chunks()
        for chunk in pending:
            documents = (
                self.store.read("documents").filter(col("chunk") == chunk).drop("chunk")
            )
            with self.store.transaction(chunk) as txn:
                txn.write("results", self.annotate(documents))
                if not may_commit(chunk):
                    raise RunStoppedError(f"Stopped before committing chunk {chunk}")
            log.info("Committed chunk %d", chunk)
        return pending

    def results(self) -> DataFrame:
        return self.store.read("results")


class AppendOnlyResults:
    """Append-only result store. Each run adds only documents that have not been processed before."""

    def __init__(self, store: CommittedFolder, annotate: Annotate):
        self.store = store
        self.annotate = annotate

    def append_new(self, documents: DataFrame) -> int:
        """Annotate and append unprocessed documents, and return their count.

        Processed documents are tracked by key only, including those that produced no results.
        """
        if self.store.has("handled"):
            documents = documents.join(
                self.store.read("handled"), "doc_key", "left_anti"
            )
        with cached(
            partition_by(documents, "doc_key")
        ) as new_documents, self.store.transaction() as txn:
            n_new = new_documents.count()
            if n_new or not self.store.has("results"):
                results = self.annotate(new_documents).withColumn(
                    "run_num", lit(txn.commit.number).cast("long")
                )
                txn.write_all(results=results, handled=new_documents.select("doc_key"))
        log.info("Run %d handled %d new documents", txn.commit.number, n_new)
        return n_new

    def results(self) -> DataFrame:
        """Return all result rows, each with the ``run_num`` of the run that wrote it."""
        return self.store.read("results")


class UpsertResults:
    """Result store that tracks the latest text for each identifier as texts are updated or cleared."""

    def __init__(
        self, store: CommittedFolder, annotate: Annotate, language: str = "en"
    ):
        self.store = store
        self.annotate = annotate
        self.language = language

    def merge(self, updates: DataFrame) -> int:
        """Upsert rows of ``identifier, collected_at, text`` and return the number of new or changed texts.

        The latest row per identifier is kept, with ties broken by the lexicographically greatest text, so the result
        is independent of merge order. Only new and changed texts are annotated, and only their results are written.
        """
        with cached(self._newer_versions(updates)) as new_versions:
            n_new_versions, n_changed = new_versions.agg(
                count("*"), count_if("changed")
            ).first()
            if n_new_versions or not self.store.has("results"):
                self._commit(new_versions)
        log.info("Merged %d new or changed texts", n_changed)
        return n_changed

    def results(self) -> DataFrame:
        return self.store.unreplaced("results", "identifier")

    def _newer_versions(self, updates: DataFrame) -> DataFrame:
        """Find new versions by comparing timestamps and hashes. Stored texts are read only to break ties."""
        latest_version = F.max(struct("collected_at", "text")).alias("version")
        incoming = (
            updates.filter("identifier IS NOT NULL")
            .groupBy("identifier")
            .agg(latest_version)
        )
        incoming = incoming.selectExpr(
            "identifier", "version.*", "unhex(sha2(version.text, 256)) AS digest"
        )
        if not self.store.has("versions"):
            return incoming.selectExpr("*", "true AS changed", "false AS known")
        versions = self.store.history("versions")
        stored = versions.groupBy("identifier").agg(
            expr("max(struct(commit_num, collected_at, digest)) AS stored")
        )
        joined = incoming.join(stored, "identifier", "left").selectExpr(
            *incoming.columns,
            "stored IS NULL OR NOT digest <=> stored.digest AS changed",
            "stored IS NOT NULL AS known",
            "stored.collected_at AS stored_at",
            "stored.commit_num",
        )
        is_newer = "NOT known OR collected_at > stored_at"
        is_tie = "changed AND collected_at = stored_at"
        joined = materialize(joined.filter(f"{is_newer} OR {is_tie}"), "versions")
        if joined.filter(is_tie).isEmpty():
            return joined
        texts = versions.selectExpr("identifier", "commit_num", "text AS rival")
        resolved = (
            joined.filter(is_tie)
            .join(texts, ["identifier", "commit_num"])
            .filter("rival IS NULL OR text > rival")
        )
        return joined.filter(is_newer).unionByName(resolved.drop("rival"))

    def _commit(self, new_versions: DataFrame) -> None:
        changed = new_versions.filter("changed")
        valid_rows = changed.filter(~is_too_long(col("text")))
        documents = unique_documents(
            valid_rows, "identifier", "text", lit(self.language)
        )
        with self.store.transaction() as txn:
            txn.write_all(
                results=self.annotate(documents),
                versions=new_versions.select(
                    "identifier", "collected_at", "digest", "text"
                ),
                replaced=changed.filter("known").select("identifier"),
            )
