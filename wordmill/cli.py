"""The command line: annotate a corpus, build a language pack, train models, and load or export result tables."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordmill.learning.language_pack import build_language_pack
from wordmill.plans.annotation import run
from wordmill.plans.learned import train_models, train_sentiment
from wordmill.plans.loading import load_results
from wordmill.plans.settings import BACKENDS, RunSettings, Source
from wordmill.plans.words import learn_contractions, learn_vectors
from wordmill.runtime.session import build_session
from wordmill.schemas import TASKS
from wordmill.sources.catalog import WRITE_MODES, Namespace
from wordmill.sources.conllu import read_conllu
from wordmill.sources.csv_files import write_csv
from wordmill.sources.resources import Resources, get_language_pack_folder
from wordmill.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wordmill").setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_source(options: argparse.Namespace) -> Source:
    namespace, _, name = options.source.rpartition(".")
    return Source(
        name,
        options.id_column,
        options.text_column,
        path=options.path,
        format=options.format,
        namespace=namespace or None,
        language_column=options.language_column,
    )


def _build_target_namespace(
    spark: SparkSession, options: argparse.Namespace
) -> Namespace:
    return Namespace(
        spark,
        options.namespace,
        options.location,
        options.catalog,
        options.table_format,
    )


def _run_annotate(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = RunSettings(
        _build_source(options),
        options.tasks,
        options.namespace,
        location=options.location,
        backend=options.backend,
        language=options.language,
        resources=options.resources,
        model=options.model,
        split_contractions=options.split_contractions,
        learned_sentences=options.learned_sentences,
        write_mode=options.write_mode,
        catalog=options.catalog,
        table_format=options.table_format,
        min_language_fit=options.min_language_fit,
    )
    run(spark, settings)


def _read_treebank(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.conllu:
        return read_conllu(spark, options.conllu).drop("block")
    return read_table(spark, options.data, "treebank")


def _pack(spark: SparkSession, options: argparse.Namespace) -> None:
    rated_posts = read_table(spark, options.data, "rated_posts")
    pack = options.to or get_language_pack_folder(spark)
    build_language_pack(_read_treebank(spark, options), rated_posts, pack)


def _run_contractions(spark: SparkSession, options: argparse.Namespace) -> None:
    docs = read_table(spark, options.data, "parsed_docs")
    pack = options.to or get_language_pack_folder(spark)
    learn_contractions(
        docs, options.export, pack, _build_target_namespace(spark, options)
    )


def _run_vectors(spark: SparkSession, options: argparse.Namespace) -> None:
    learn_vectors(
        _build_source(options),
        options.model,
        _build_target_namespace(spark, options),
        options.language,
    )


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    word_tasks = [task for task in options.tasks if task != "sentiment"]
    step_flags = {
        name: getattr(options, name)
        for name in ("learn_sentences", "learn_tokens", "learn_languages")
    }
    if word_tasks or any(step_flags.values()):
        train_models(
            _read_treebank(spark, options),
            word_tasks,
            options.model,
            decode=options.decode,
            **step_flags,
        )
    elif not options.tasks:
        raise ValueError("Name a task or a step to learn")
    if "sentiment" in options.tasks:
        resources = (
            Resources(spark, options.resources)
            if options.resources
            else Resources.installed(spark)
        )
        train_sentiment(
            read_table(spark, options.data, "rated_posts"), resources, options.model
        )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    load_results(
        options.folder,
        TASKS[options.task].schema,
        _build_target_namespace(spark, options),
        options.table,
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    write_csv(
        (
            spark.read.parquet(options.path)
            if options.path
            else spark.table(options.table)
        ),
        options.folder,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wordmill",
        description=__doc__,
        epilog="@FILE reads arguments from a file.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--namespace",
        required=True,
        help="namespace of the result tables; created if absent",
    )
    target.add_argument(
        "--location", help="folder for a new namespace; by default the warehouse folder"
    )
    target.add_argument(
        "--catalog", help="catalog of the result tables; by default the current one"
    )
    target.add_argument(
        "--table-format",
        default="parquet",
        help="parquet, orc, json or that of a connector",
    )

    labelled = argparse.ArgumentParser(add_help=False)
    labelled.add_argument(
        "data", help="folder that holds treebank.parquet and rated_posts.parquet"
    )
    labelled.add_argument(
        "--conllu", help="take the sentences from this folder of CoNLL-U files instead"
    )

    corpus = argparse.ArgumentParser(add_help=False, parents=[target])
    corpus.add_argument(
        "source", help="a catalog table or, with --path, a name for the source"
    )
    corpus.add_argument("--path", help="read the source from this file or folder")
    corpus.add_argument(
        "--format",
        default="parquet",
        help="format at --path: csv, parquet, orc, json and so on",
    )
    corpus.add_argument("--id-column", required=True)
    corpus.add_argument("--text-column", required=True)
    corpus.add_argument("--language", default="en")
    corpus.add_argument(
        "--language-column", help="take each document's language from this column"
    )

    annotate = commands.add_parser(
        "annotate", parents=[corpus], help="annotate a table or a folder of CSV files"
    )
    annotate.set_defaults(command=_run_annotate)
    annotate.add_argument("--tasks", required=True, nargs="+", choices=list(TASKS))
    annotate.add_argument("--backend", default="rules", choices=BACKENDS)
    annotate.add_argument(
        "--resources", help="folder of word lists; by default the stored language pack"
    )
    annotate.add_argument(
        "--model",
        help="folder of saved models, module:function (custom) or package (spacy, stanza)",
    )
    annotate.add_argument(
        "--min-language-fit",
        type=float,
        help="detect und for texts that fit less; from 0 to 1",
    )
    annotate.add_argument(
        "--split-contractions",
        action="store_true",
        help="expand words such as French au",
    )
    annotate.add_argument(
        "--learned-sentences",
        action="store_true",
        help="let a model place sentence borders",
    )
    annotate.add_argument("--write-mode", default="append", choices=WRITE_MODES)

    pack = commands.add_parser(
        "pack",
        parents=[labelled],
        help="derive all word lists from hand-annotated data",
    )
    pack.set_defaults(command=_pack)
    pack.add_argument(
        "--to",
        help="new folder for the pack; by default the one where runs look for it",
    )

    contractions = commands.add_parser(
        "contractions", parents=[target], help="add contractions to a language pack"
    )
    contractions.set_defaults(command=_run_contractions)
    contractions.add_argument(
        "data", help="folder that holds parsed_docs.parquet, an annotator's output"
    )
    contractions.add_argument(
        "--export", required=True, help="new folder for its sentences as CoNLL-U files"
    )
    contractions.add_argument(
        "--to", help="folder of the pack; by default the one where runs look for it"
    )

    vectors = commands.add_parser(
        "vectors", parents=[corpus], help="learn word vectors from unlabelled text"
    )
    vectors.set_defaults(command=_run_vectors)
    vectors.add_argument(
        "--model",
        required=True,
        help="folder to save them in, where train will find them",
    )

    train = commands.add_parser(
        "train", parents=[labelled], help="learn the models of the learned backend"
    )
    train.set_defaults(command=_run_train)
    train.add_argument(
        "--learn-sentences", action="store_true", help="learn sentence borders too"
    )
    train.add_argument(
        "--learn-tokens", action="store_true", help="learn word borders too"
    )
    train.add_argument(
        "--learn-languages", action="store_true", help="learn to detect languages too"
    )
    train.add_argument(
        "--decode",
        action="store_true",
        help="choose tags, trees and mentions for whole sentences",
    )
    train.add_argument(
        "--resources",
        help="word lists for sentiment; by default the stored language pack",
    )
    train.add_argument("--tasks", default=[], nargs="+", choices=list(TASKS))
    train.add_argument("--model", required=True, help="folder to save the models in")

    load = commands.add_parser(
        "load", parents=[target], help="append a folder of result CSV files to a table"
    )
    load.set_defaults(command=_run_load)
    load.add_argument("folder")
    load.add_argument(
        "--task",
        required=True,
        choices=list(TASKS),
        help="the task whose columns the files have",
    )
    load.add_argument("--table", required=True)

    export = commands.add_parser(
        "export", help="write a result table to a new folder of CSV files"
    )
    export.set_defaults(command=_run_export)
    export.add_argument("folder")
    export_source = export.add_mutually_exclusive_group(required=True)
    export_source.add_argument("--table", help="a catalog table")
    export_source.add_argument("--path", help="the table's folder")
    return parser
