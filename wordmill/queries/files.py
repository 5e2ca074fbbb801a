"""Jobs that read, load, export and union CSV files, CoNLL-U files and result batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordmill import schemas
from wordmill.operators.results import conform_to_schema
from wordmill.plans.backends import flat_table, nested_table
from wordmill.plans.loading import load_results, validate_files
from wordmill.queries import inputs
from wordmill.runtime.storage import create_scratch_folder
from wordmill.sources.catalog import Namespace
from wordmill.sources.conllu import read_conllu, write_conllu
from wordmill.sources.csv_files import (
    select_columns_by_header,
    read_exported_csv,
    read_records,
    write_csv,
)
from wordmill.sources.tables import read_table


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ID and text of each valid record in the comment files, quarantining invalid records."""
    id_column, text_column = inputs.COMMENT_COLUMNS
    records = read_records(
        spark, inputs.unpack_csv_table(spark, data_dir, "comment_files")
    )
    comments = select_columns_by_header(records, identifier=id_column, text=text_column)
    rejected_records = comments.filter("reason IS NOT NULL").select(
        "file_name", "record", "reason"
    )
    Namespace.scratch(spark).write(rejected_records, "comments_set_aside")
    return comments.filter("reason IS NULL").select("file_name", "identifier", "text")


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a part-of-speech table to CSV and read it back."""
    folder = f"{create_scratch_folder(spark, 'export')}/part_of_speech"
    write_csv(flat_table(inputs.parsed_tokens(spark, data_dir), "pos"), folder)
    return read_exported_csv(spark, folder, schemas.PART_OF_SPEECH)


def exchange_conllu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the treebank to CoNLL-U and read it back as one row per sentence."""
    folder = f"{create_scratch_folder(spark, 'export')}/treebank"
    write_conllu(read_table(spark, data_dir, "treebank"), folder)
    sentences = read_conllu(spark, folder)
    return sentences.selectExpr(
        "sentence_id",
        "passage_id",
        "lang",
        "fold",
        "bigint(size(words)) AS n_words",
        "block",
    )


def load_staged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entity table from the staged CSV files, skipping any file with an invalid record."""
    target = Namespace.scratch(spark)
    table = "staged_named_entities"
    load_results(
        inputs.unpack_csv_table(spark, data_dir, "staged_files"),
        schemas.ENTITIES,
        target,
        table,
    )
    return target.read(table)


def union_result_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append mentions from both annotators and the staged files to one entity table, tagged with their origin."""
    staging_folder = inputs.unpack_csv_table(spark, data_dir, "staged_files")
    batches = {
        "nested": nested_table(inputs.parsed_docs(spark, data_dir), "ner"),
        "flat": flat_table(inputs.parsed_tokens(spark, data_dir), "ner"),
        "staged": validate_files(spark, staging_folder, schemas.ENTITIES)[0],
    }
    target = Namespace.scratch(spark)
    table = "all_named_entities"
    for origin, batch in batches.items():
        target.write(
            conform_to_schema(
                batch.withColumn("origin", lit(origin)), schemas.ENTITIES_WITH_ORIGIN
            ),
            table,
        )
    return target.read(table)
