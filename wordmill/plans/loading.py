"""Ingest externally generated result files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.types import StructType

from wordmill.operators.results import conform_to_schema
from wordmill.runtime.joins import lookup
from wordmill.runtime.session import run_concurrently
from wordmill.runtime.storage import materialize
from wordmill.sources.catalog import Namespace
from wordmill.sources.csv_files import validate_records, read_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    rows_loaded: int
    files_rejected: int


def validate_files(
    spark: SparkSession, folder: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return the rows from fully valid files, and one row per rejected file with a rejection reason."""
    validated = validate_records(read_records(spark, folder, may_be_empty=True), schema)
    rejected = materialize(
        validated.filter("reason IS NOT NULL")
        .groupBy("file_name")
        .agg(
            F.min(struct("reason", "record")).alias("example"),
            count("*").alias("n_bad_records"),
        )
        .select("file_name", "example.*", "n_bad_records"),
        "rejected-files",
    )
    accepted = lookup(
        validated,
        rejected.select("file_name"),
        ["file_name"],
        "left_anti",
        salt_by=["record"],
    )
    return conform_to_schema(accepted, schema), rejected


def load_results(
    folder: str, schema: StructType, target: Namespace, table: str
) -> LoadReport:
    """Append a folder of result CSV files to a table, rejecting any file that contains an invalid record.

    Rejected files are listed in ``<table>_rejected_files``.
    """
    rows, rejected = validate_files(target.spark, folder, schema)
    report = LoadReport(
        *run_concurrently(
            target.spark,
            lambda: target.write(rows, table),
            lambda: target.write(rejected, f"{table}_rejected_files"),
        )
    )
    log.info(
        "Loaded %d rows into %s and rejected %d files",
        report.rows_loaded,
        table,
        report.files_rejected,
    )
    return report
