"""Lookup tables that the rule-based annotators join against."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from wordmill.functions.text import split_words
from wordmill.runtime.joins import can_broadcast
from wordmill.runtime.storage import SharedPath
from wordmill.sources.tables import declared_schema, read_table, require_columns

RESOURCE_NAMES = ("lexicon", "suffix_rules", "cue_words", "gazetteer", "polarity")
LANGUAGE_PACK_SETTING = "spark.wordmill.languagePack"


def get_language_pack_folder(spark: SparkSession) -> str:
    """Return the folder used when a run specifies no resources, by default ``language_pack`` in the warehouse."""
    return (
        spark.conf.get(LANGUAGE_PACK_SETTING, None)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/language_pack"
    )


class Resources:
    """Language resource tables, loaded lazily from ``folder`` unless passed as keyword arguments.

    ``Resources(spark, folder, lexicon=custom_lexicon)`` overrides one table and keeps the others. Tables may
    contain duplicate rows; each annotator deduplicates them by key before joining.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        for name, table in tables.items():
            if name not in RESOURCE_NAMES:
                raise ValueError(
                    f"Unknown resource {name!r}; choose from {', '.join(RESOURCE_NAMES)}"
                )
            require_columns(table, declared_schema(name).names, name)
        self._spark = spark
        self._folder = folder
        self._tables = tables

    @classmethod
    def installed(cls, spark: SparkSession) -> "Resources":
        """Return the language pack in :func:`get_language_pack_folder`. Rows are matched to documents by language."""
        folder = get_language_pack_folder(spark)
        if not SharedPath(spark, folder).exists():
            raise FileNotFoundError(
                f"The run needs resources: name them, or build a language pack in {folder}"
            )
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._folder is None:
                raise ValueError(
                    f"The resource {name} is needed, but neither it nor a folder was given"
                )
            df = read_table(self._spark, self._folder, name)
            # Coalesce tables small enough to broadcast into one partition, so deduplication needs no shuffle.
            self._tables[name] = df.coalesce(1) if can_broadcast(df) else df
        return self._tables[name]

    def cues(self, kind: str, *columns: str) -> DataFrame:
        """Return distinct ``lang``, ``form`` and ``columns`` for one cue kind: abbreviation, negator or contraction."""
        return (
            self.table("cue_words")
            .filter(col("kind") == kind)
            .select("lang", "form", *columns)
            .distinct()
        )

    @cached_property
    def shortest_suffix(self) -> int:
        """The length of the shortest suffix that has a rule."""
        return (
            self.table("suffix_rules")
            .selectExpr("coalesce(min(length(suffix)), 1)")
            .first()[0]
        )

    @cached_property
    def longest_phrase(self) -> int:
        """The number of words in the gazetteer's longest phrase."""
        return (
            self.table("gazetteer")
            .agg(F.max(size(split_words(col("phrase")))))
            .first()[0]
            or 1
        )
