"""End-to-end annotation jobs. Each appends to its output table and returns the rows read back from it."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from wordmill.operators.loaders import load_chain_baseline
from wordmill.plans.annotation import (
    RunReport,
    import_flat,
    import_nested,
    run,
    write_tasks,
)
from wordmill.plans.backends import ModelBackend
from wordmill.plans.settings import RunSettings, Source
from wordmill.queries import inputs
from wordmill.runtime.joins import repartition_if_small
from wordmill.runtime.session import changed_settings
from wordmill.runtime.storage import materialize
from wordmill.schemas import TASKS
from wordmill.sources.catalog import Namespace
from wordmill.sources.resources import LANGUAGE_PACK_SETTING
from wordmill.sources.tables import read_table


def _run_rules(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[str],
    source: Source | None = None,
) -> RunReport:
    target = Namespace.scratch(spark)
    source = source or inputs.posts_source(data_dir)
    return run(
        spark,
        RunSettings(source, tasks, target.name, target.location, resources=data_dir),
    )


def _import_nested(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    docs = read_table(spark, data_dir, "parsed_docs")
    return import_nested(docs, "archive", [task], Namespace.scratch(spark)).read(task)


def _import_flat(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return import_flat(
        inputs.parsed_tokens(spark, data_dir),
        "archive",
        [task],
        Namespace.scratch(spark),
    ).read(task)


def part_of_speech_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each word in the posts with its lemma, tags and offsets."""
    return _run_rules(spark, data_dir, ["pos"]).read("pos")


def named_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entity mentions and their types from the posts."""
    return _run_rules(spark, data_dir, ["ner"]).read("ner")


def depparse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each word in the posts with its dependency head."""
    return _run_rules(spark, data_dir, ["depparse"]).read("depparse")


def morphology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each word in the posts with its 13 morphological features."""
    return _run_rules(spark, data_dir, ["morphology"]).read("morphology")


def sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall sentiment of each post."""
    return _run_rules(spark, data_dir, ["sentiment"]).read("sentiment")


def csv_annotation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the part-of-speech table for the comments in a folder of CSV files."""
    folder = inputs.unpack_csv_table(spark, data_dir, "comment_files")
    source = Source("comments", *inputs.COMMENT_COLUMNS, path=folder, format="csv")
    return _run_rules(spark, data_dir, ["pos"], source).read("pos")


def configured_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the posts with all five tasks in one run and return the size of each output table."""
    report = _run_rules(spark, data_dir, list(TASKS))

    def compute_table_stats(task: str) -> DataFrame:
        table = report.read(task)
        return table.select(
            lit(task).alias("task"),
            lit(report.tables[task]).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct("identifier").alias("n_identifiers"),
            lit(len(table.columns)).cast("long").alias("n_columns"),
        )

    return reduce(DataFrame.unionByName, map(compute_table_stats, report.tables))


def run_with_language_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five tasks on the posts using a language pack and return the label counts for each output table."""
    target = Namespace.scratch(spark)
    settings = RunSettings(
        inputs.posts_source(data_dir),
        list(TASKS),
        target.name,
        target.location,
        language="en",
    )
    with changed_settings(
        spark, {LANGUAGE_PACK_SETTING: inputs.language_pack(spark, data_dir)}
    ):
        report = run(spark, settings)
    label_exprs = {
        "ner": "type",
        "pos": "upos",
        "depparse": "CASE sign(bigint(head_num) - word_num) WHEN -1 THEN 'before' WHEN 1 THEN 'after' ELSE 'self' END",
        "morphology": "coalesce(features_Number, 'none')",
        "sentiment": "label",
    }
    task_dfs = (
        report.read(task).select(lit(task), F.expr(expr), "identifier")
        for task, expr in label_exprs.items()
    )
    return (
        reduce(DataFrame.union, task_dfs)
        .toDF("task", "label", "identifier")
        .groupBy("task", "label")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("identifier").alias("n_identifiers"),
        )
    )


def publish_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts' entity table as Parquet, ORC and JSON, and return the rows with their catalog format."""
    source = inputs.posts_source(data_dir)
    catalog = spark.catalog.currentCatalog()

    def publish(table_format: str) -> DataFrame:
        target = Namespace.scratch(spark)
        settings = RunSettings(
            source, ["ner"], target.name, target.location, resources=data_dir
        )
        report = run(
            spark, replace(settings, catalog=catalog, table_format=table_format)
        )
        recorded_format = report.namespace.recorded_format(report.tables["ner"])
        return report.read("ner").select(
            lit(recorded_format).alias("table_format"), "*"
        )

    return reduce(DataFrame.unionByName, map(publish, ("parquet", "orc", "json")))


def rerun_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity table's row counts after each of two identical append runs and one overwrite run."""
    target = Namespace.scratch(spark)
    source = inputs.posts_source(data_dir)
    counts_per_run = []
    for run_num, mode in enumerate(("append", "append", "overwrite"), 1):
        settings = RunSettings(
            source,
            ["ner"],
            target.name,
            target.location,
            resources=data_dir,
            write_mode=mode,
        )
        table = run(spark, settings).read("ner")
        row_counts = table.selectExpr(
            f"{run_num}L AS run_num",
            f"'{mode}' AS write_mode",
            "count(*) AS n_rows",
            "count(DISTINCT struct(*)) AS n_distinct_rows",
        )
        counts_per_run.append(materialize(row_counts, "table-size"))
    return reduce(DataFrame.unionByName, counts_per_run)


def custom_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dependency table for the long documents with a per-document Python model (the chain baseline)."""
    documents = inputs.long_documents(spark, data_dir, name_unknown_language=True)
    backend = ModelBackend(load_chain_baseline)
    annotate = partial(backend.annotate, repartition_if_small(documents, "doc_key"))
    report = write_tasks(
        documents,
        annotate,
        "documents",
        backend.name,
        ["depparse"],
        Namespace.scratch(spark),
    )
    return report.read("depparse")


def nested_part_of_speech_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the part-of-speech table from the nested annotator's output."""
    return _import_nested(spark, data_dir, "pos")


def nested_depparse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dependency table from the nested annotator's output."""
    return _import_nested(spark, data_dir, "depparse")


def nested_morphology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the morphology table from the nested annotator's output, preserving multi-valued features."""
    return _import_nested(spark, data_dir, "morphology")


def nested_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity table from the nested annotator's spans."""
    return _import_nested(spark, data_dir, "ner")


def flat_part_of_speech_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the part-of-speech table from the flat annotator's output."""
    return _import_flat(spark, data_dir, "pos")


def flat_depparse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dependency table from the flat annotator's document-level head indices."""
    return _import_flat(spark, data_dir, "depparse")


def flat_morphology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the morphology table from the flat annotator's output, keeping only the first value of each feature."""
    return _import_flat(spark, data_dir, "morphology")


def flat_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity table from the flat annotator's IOB tags."""
    return _import_flat(spark, data_dir, "ner")
