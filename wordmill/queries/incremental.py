"""Incremental jobs over the posts, where each run continues from the state persisted by earlier runs."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators.documents import clean_documents, select_documents
from wordmill.plans.backends import RulesBackend
from wordmill.plans.incremental import (
    Annotate,
    ChunkedRun,
    UpsertResults,
    AppendOnlyResults,
    RunStoppedError,
)
from wordmill.queries import inputs
from wordmill.runtime.storage import create_scratch_folder
from wordmill.sources.commits import CommittedFolder
from wordmill.sources.resources import Resources
from wordmill.sources.tables import read_table

_INITIAL_LOAD_FILTER = "collected_at < TIMESTAMP '2024-03-01 00:00:00Z'"


def _build_rules_annotator(spark: SparkSession, data_dir: str, task: str) -> Annotate:
    return partial(RulesBackend(Resources(spark, data_dir)).annotate, task=task)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entity mentions from the posts in a run that is interrupted in its second chunk and restarted twice."""
    folder = create_scratch_folder(spark, "run")
    annotate = _build_rules_annotator(spark, data_dir, "ner")
    interrupted_run = ChunkedRun(CommittedFolder(spark, folder), annotate)
    interrupted_run.divide(inputs.english_posts(spark, data_dir), n_chunks=3)
    with suppress(RunStoppedError):
        interrupted_run.work(may_commit=lambda chunk: chunk < 2)

    ChunkedRun(CommittedFolder(spark, folder), annotate).work()
    final_run = ChunkedRun(CommittedFolder(spark, folder), annotate)
    final_run.work()
    return final_run.results()


def append_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment incrementally: load the posts collected before March, then run twice over all posts."""
    posts = read_table(spark, data_dir, "posts")
    table = AppendOnlyResults(
        CommittedFolder(spark, create_scratch_folder(spark, "run")),
        _build_rules_annotator(spark, data_dir, "sentiment"),
    )
    for snapshot in (posts.filter(_INITIAL_LOAD_FILTER), posts, posts):
        table.append_new(
            clean_documents(select_documents(snapshot, *inputs.POST_COLUMNS))
        )
    return table.results()


def upsert_edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the latest text of each post: load the rows collected before March, then upsert the rest twice."""
    posts = read_table(spark, data_dir, "posts").selectExpr(
        "string(post_id) AS identifier", "collected_at", "message AS text"
    )
    table = UpsertResults(
        CommittedFolder(spark, create_scratch_folder(spark, "run")),
        _build_rules_annotator(spark, data_dir, "pos"),
    )
    updates = posts.filter(f"NOT {_INITIAL_LOAD_FILTER}")
    for batch in (posts.filter(_INITIAL_LOAD_FILTER), updates, updates):
        table.merge(batch)
    return table.results()
