"""Tests that compare the built-in queries with their DuckDB SQL reference implementations."""

import inspect
import shutil

import pytest

from tests.helpers import assert_matches_sql
from wordmill.operators.flat import BLOCK_TOKENS_SETTING
from wordmill.operators.segment import BLOCK_CHUNKS_SETTING
from wordmill.queries import (
    annotation,
    entities,
    files,
    incremental,
    jobs,
    language,
    quality,
    training,
)
from wordmill.queries.sql import has_sql
from wordmill.runtime.joins import BROADCAST_LIMIT_SETTING
from wordmill.sources.csv_files import WHOLE_FILE_LIMIT_SETTING

QUERIES = {
    name: query
    for module in (
        jobs,
        annotation,
        files,
        incremental,
        quality,
        language,
        entities,
        training,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_sql(name)
}

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
TINY_BLOCKS_CONF = {BLOCK_TOKENS_SETTING: 8, BLOCK_CHUNKS_SETTING: 2}
SPLIT_FILES_CONF = {
    WHOLE_FILE_LIMIT_SETTING: 250,
    "spark.sql.files.maxPartitionBytes": 90,
}
NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Auckland"}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.endswith(("_job", "_pack", "_conllu"))]
)
def test_query_matches_sql_on_standard_tables(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir) > 0


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("named_entities_job", "posts"),
        ("rerun_write_modes", "posts"),
        ("resume_after_stop", "posts"),
        ("run_counts", "posts"),
    ],
)
def test_entity_queries_require_only_source_table_and_gazetteer(
    spark, awkward_dir, tmp_path, name, source
):
    for table in (source, "gazetteer"):
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path)
    assert (
        assert_matches_sql(QUERIES[name](spark, str(tmp_path)), name, awkward_dir) > 0
    )
