"""Helpers for building small test DataFrames and comparing results."""

import datetime
import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordmill.queries.sql import read_sql
from wordmill.runtime.session import changed_settings


def make_arrow_table(rows: Iterable, schema: StructType | str) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a Spark schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct(to_arrow_schema(schema)))
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow. Unlike one created from a list, it has a known size and needs no Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def documents(spark: SparkSession, *texts: str, lang: str = "en") -> DataFrame:
    """Create a documents DataFrame from the texts, with identifiers d1, d2 and so on."""
    rows = [
        (doc_key, f"d{doc_key}", lang, text) for doc_key, text in enumerate(texts, 1)
    ]
    return make_dataframe(
        spark, rows, "doc_key bigint, identifier string, lang string, text string"
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, converting timestamps to timezone-naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns), strict=True))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert got == want or (
            len(got) == len(want) and all(map(_values_match, got, want))
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the reference SQL output, and return the row count."""
    expected = run_sql(read_sql(query_name), data_dir)
    assert result.columns == expected.column_names
    for field, expected_field in zip(
        to_arrow_schema(result.schema), expected.schema, strict=True
    ):
        assert field.type == expected_field.type or pa.types.is_timestamp(
            field.type
        ), field.name
    assert_rows_equal(result, collect_sorted_rows(expected))
    return expected.num_rows


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def override_spark_conf(
    spark: SparkSession, overrides: dict[str, object]
) -> AbstractContextManager[None]:
    """Return a context manager that temporarily overrides the Spark session configuration."""
    return changed_settings(
        spark, {key: str(value) for key, value in overrides.items()}
    )


def at(day: int, hour: int = 0) -> datetime.datetime:
    """Return the UTC timestamp at the given day and hour offset from 2024-01-01."""
    return datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=day, hours=hour
    )


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, int | float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
