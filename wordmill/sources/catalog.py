"""Read and write output tables in a catalog namespace."""

import logging
import re
import uuid
from threading import Lock
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import IntegralType, StringType, StructType

from wordmill.runtime.storage import SharedPath, create_scratch_folder

WRITE_MODES = ("append", "overwrite")

_SESSION_CATALOG = "spark_catalog"
_BUILT_IN_FORMATS = ("parquet", "orc", "json")
_LOSSY_FORMATS = ("csv", "text", "xml")

log = logging.getLogger(__name__)


class SchemaMismatchError(ValueError):
    """Raised when the columns, types or format of a write do not match the target table."""


def validate_name(name: str, object_type: str) -> str:
    if not isinstance(name, str) or not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"The {object_type} name {name!r} must be made of letters, digits and underscores"
        )
    return name


def validate_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )


class Namespace:
    """A namespace of output tables that share a format. The namespace and its tables are created on first write.

    ``catalog`` defaults to the session's current catalog. In Spark's session catalog, each table is stored in a
    folder of the same name under the namespace location. Existing files from an earlier application become part of
    the table, so appends work even without a persistent metastore. Other catalogs manage their own table locations.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        catalog: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.name = validate_name(name, "namespace")
        self.location = location
        self.catalog = _validate_catalog(
            spark, catalog or spark.catalog.currentCatalog()
        )
        self.table_format = _validate_format(spark, table_format)
        self._creating = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Return a uniquely named namespace in scratch space, not yet created in the catalog."""
        return cls(
            spark,
            f"wordmill_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "tables"),
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def write(self, df: DataFrame, table: str, mode: str = "append") -> int:
        """Write ``df`` to a table in append or overwrite mode and return the number of rows written.

        A new table takes its schema and column comments from ``df``.
        """
        validate_write_mode(mode)
        name = self._qualified(table)
        if self.spark.catalog.tableExists(name):
            _require_matching_schema(df.schema, self.read(table).schema, name)
            if (existing_format := self.recorded_format(table)) != self.table_format:
                raise SchemaMismatchError(
                    f"{name} has the format {existing_format}, not {self.table_format}"
                )
        else:
            self._create(table, df.schema)
        observation = Observation()
        df.observe(observation, count("*").alias("n_rows")).write.insertInto(
            name, overwrite=mode == "overwrite"
        )
        n_rows = observation.get["n_rows"]
        log.info(
            "Wrote %d rows of %d columns to %s (%s)", n_rows, len(df.schema), name, mode
        )
        return n_rows

    def full_name(self, table: str) -> str:
        return f"{self.catalog}.{self.name}.{table}"

    def recorded_format(self, table: str) -> str:
        """Return the table's format (provider) from the catalog metadata, in lowercase."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(table)}"
        ).collect()
        return (
            {row.col_name: row.data_type for row in details}
            .get("Provider", self.table_format)
            .lower()
        )

    def _qualified(self, table: str) -> str:
        return f"`{self.catalog}`.`{self.name}`.`{validate_name(table, 'table')}`"

    def _create(self, table: str, schema: StructType) -> None:
        name = f"`{self.catalog}`.`{self.name}`"
        path = None
        options = {}
        with self._creating:
            if self.location:
                location = SharedPath(self.spark, self.location).uri
                self.spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION :location",
                    {"location": location},
                )
            else:
                self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")
        if self.catalog == _SESSION_CATALOG:
            path = f"{unquote(self.spark.catalog.getDatabase(name).locationUri)}/{table.lower()}"
            self._check_left_files(path, schema)
            options = (
                _parquet_compression_options(self.spark, schema)
                if self.table_format == "parquet"
                else {}
            )
        self.spark.catalog.createTable(
            self._qualified(table), path, self.table_format, schema, **options
        )

    def _check_left_files(self, path: str, schema: StructType) -> None:
        SharedPath(self.spark, path).make_folder()
        # JSON files do not store column types, so their schema cannot be validated.
        if (
            self.table_format != "json"
            and SharedPath(self.spark, f"{path}/part-*").has_matches()
        ):
            _require_matching_schema(
                schema, self.spark.read.load(path, self.table_format).schema, path
            )


def _parquet_compression_options(
    spark: SparkSession, schema: StructType
) -> dict[str, str]:
    """Return Parquet options that delta-encode offsets, numbers and IDs, which change little between adjacent words.

    Min/max statistics are disabled for string columns other than IDs. They cost two comparisons per value and would
    not enable page skipping, because the words and labels in every page span the whole alphabet.

    If the session sets a Parquet codec, that codec and Spark's default encodings are used instead.
    """
    if spark.conf.get("spark.sql.parquet.compression.codec", None):
        return {}
    delta_columns = [
        f.name
        for f in schema
        if isinstance(f.dataType, IntegralType) or f.name.endswith("_id")
    ]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in delta_columns
    }
    text_columns = [
        f.name
        for f in schema
        if isinstance(f.dataType, StringType)
        and f.name not in ("identifier", *delta_columns)
    ]
    statistics_options = {
        f"parquet.column.statistics.enabled#{name}": "false" for name in text_columns
    }
    return {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        **dictionary_options,
        **statistics_options,
    }


def _validate_catalog(spark: SparkSession, catalog: str) -> str:
    if validate_name(catalog, "catalog") != _SESSION_CATALOG and not spark.conf.get(
        f"spark.sql.catalog.{catalog}", None
    ):
        raise ValueError(f"The session has no catalog {catalog!r}")
    return catalog


def _validate_format(spark: SparkSession, table_format: str) -> str:
    table_format = validate_name(table_format, "format").lower()
    if table_format in _LOSSY_FORMATS:
        raise ValueError(
            f"A table in the format {table_format} would not keep all texts; export to CSV instead"
        )
    if table_format not in _BUILT_IN_FORMATS:
        try:
            data_source_cls = (
                spark._jvm.org.apache.spark.sql.execution.datasources.DataSource
            )
            data_source_cls.lookupDataSource(
                table_format, spark._jsparkSession.sessionState().conf()
            )
        except (Py4JJavaError, AnalysisException) as error:
            raise ValueError(
                f"The session has no table format {table_format!r}"
            ) from error
    return table_format


def _require_matching_schema(
    input_schema: StructType, target_schema: StructType, target: str
) -> None:
    if [(f.name, f.dataType) for f in input_schema] != [
        (f.name, f.dataType) for f in target_schema
    ]:
        raise SchemaMismatchError(
            f"{target} holds {target_schema.simpleString()}, not {input_schema.simpleString()}"
        )
