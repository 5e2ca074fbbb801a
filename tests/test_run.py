"""End-to-end tests for run settings, sources, result tables and the CLI."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import assert_rows_equal, make_dataframe
from wordmill import RunSettings, Source, run, schemas
from wordmill.cli import main
from wordmill.plans.annotation import import_flat, import_nested
from wordmill.plans.backends import UnsupportedTaskError
from wordmill.sources.catalog import Namespace, SchemaMismatchError
from wordmill.sources.tables import MissingColumnError, read_table

OVERSIZED_TEXT = "é" * 1_000_001


@pytest.fixture
def target(spark):
    return Namespace.scratch(spark)


@pytest.fixture
def base(spark, resources, target):
    rows = [
        (1, "Ada left."),
        (1, "Ada left."),
        (1, "York"),
        (2, "no one"),
        (None, "Ada"),
        (3, None),
        (4, OVERSIZED_TEXT),
    ]
    make_dataframe(spark, rows, "`note.id` int, body string").createOrReplaceTempView(
        "notes"
    )
    return RunSettings(
        Source("notes", "note.id", "body"),
        ["ner"],
        target.name,
        target.location,
        resources=resources,
    )


@pytest.mark.parametrize(
    "change",
    [
        {"tasks": []},
        {"tasks": "ner"},
        {"tasks": ["ner", "parse"]},
        {"backend": "other"},
        {"backend": ["rules", "spacy"]},
        {"backend": None},
        {"backend": "custom"},
        {"backend": "spacy", "split_contractions": True},
        {"learned_sentences": True},
        {"namespace": ""},
        {"namespace": "a-b"},
        {"namespace": "a\n"},
        {"language": ""},
        {"write_mode": "merge"},
    ],
)
def test_invalid_settings_are_rejected(change):
    valid_settings = RunSettings(
        Source("notes", "id", "body"), ["ner"], "results", resources="lists"
    )
    with pytest.raises(ValueError):
        replace(valid_settings, **change)


def test_invalid_source_names_are_rejected():
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        Source("notes; --", "id", "body")


def test_run_writes_nothing_when_validation_fails(spark, base, tmp_path):
    failure_cases = [
        (AnalysisException, {"source": Source("absent", "id", "body")}),
        (MissingColumnError, {"source": Source("notes", "id", "body")}),
        (
            FileNotFoundError,
            {"source": Source("notes", "id", "body", str(tmp_path), "csv")},
        ),
        (AnalysisException, {"resources": str(tmp_path), "tasks": ["ner", "pos"]}),
        (FileNotFoundError, {"resources": None}),
        (ValueError, {"catalog": "absent"}),
        (ValueError, {"table_format": "absent"}),
        (ValueError, {"table_format": "csv"}),
        (UnsupportedTaskError, {"backend": "spacy", "tasks": ["ner", "sentiment"]}),
    ]
    for error, overrides in failure_cases:
        with pytest.raises(error):
            run(spark, replace(base, **overrides))
    assert not spark.catalog.databaseExists(base.namespace)


def test_run_reports_counts_adds_column_comments_and_quarantines_invalid_rows(
    spark, base, target
):
    report = run(spark, base)
    assert (report.documents_read, report.rows_set_aside, report.rows_written) == (
        3,
        2,
        {"ner": 2},
    )
    assert report.tables == {"ner": "notes_rules_named_entities"}
    columns = spark.catalog.listColumns(f"{target.name}.notes_rules_named_entities")
    assert [column.name for column in columns] == schemas.ENTITIES.names
    assert all(column.description for column in columns)
    quarantined_df = target.read("notes_rules_set_aside")
    assert_rows_equal(
        quarantined_df,
        [(None, None, "Ada", "null_id"), (None, "4", OVERSIZED_TEXT, "too_long")],
    )


@pytest.mark.parametrize("texts", [[], ["no one"]])
def test_task_without_results_creates_empty_table(spark, base, texts):
    make_dataframe(
        spark, enumerate(texts), "`note.id` int, body string"
    ).createOrReplaceTempView("notes")
    report = run(spark, base)
    assert (report.documents_read, report.rows_written) == (len(texts), {"ner": 0})
    assert report.read("ner").columns == schemas.ENTITIES.names


def test_json_source_with_language_column(spark, base, tmp_path):
    make_dataframe(
        spark, [(1, "au", "FR"), (2, "au", None)], "id int, body string, tongue string"
    ).write.json(f"{tmp_path}/in")
    source = Source(
        "notes", "id", "body", f"{tmp_path}/in", "json", language_column="tongue"
    )
    result_df = run(
        spark, replace(base, source=source, tasks=["pos"], split_contractions=True)
    ).read("pos")
    assert_rows_equal(
        result_df.select("word_id", "word"),
        [("1_1_1", "à"), ("1_1_2", "le"), ("2_1_1", "au")],
    )


def test_append_requires_matching_table_format(spark, base):
    orc_settings = replace(base, catalog="spark_catalog", table_format="ORC")
    report = [run(spark, orc_settings) for _ in range(2)][-1]
    assert (
        f"2 rows to spark_catalog.{base.namespace}.notes_rules_named_entities"
        in str(report)
    )
    assert all(path.endswith(".orc") for path in report.read("ner").inputFiles())
    with pytest.raises(SchemaMismatchError, match="format orc"):
        run(spark, base)
    assert report.read("ner").count() == 4


def test_schema_mismatch_leaves_table_unchanged(spark, target):
    df = make_dataframe(spark, [("7", "Ada", "PERSON", 0, 3)], schemas.ENTITIES)
    target.write(df, "found")
    for mismatched_df in (
        df.drop("type"),
        df.withColumn("end_char", df.end_char.cast("int")),
    ):
        for mode in ("append", "overwrite"):
            with pytest.raises(SchemaMismatchError):
                target.write(mismatched_df, "found", mode)
    assert target.read("found").count() == 1


def test_write_preserves_files_from_previous_application(spark, tmp_path):
    df = make_dataframe(spark, [("7", "Ada", "PERSON", 0, 3)], schemas.ENTITIES)
    location = str(tmp_path / "my results 100%")
    Namespace(spark, "earlier_application", location).write(df, "found")
    new_namespace = Namespace(spark, "later_application", location)
    with pytest.raises(SchemaMismatchError):
        new_namespace.write(df.drop("type"), "found")
    new_namespace.write(df, "found")
    assert (
        new_namespace.read("found").count()
        == spark.read.parquet(f"{location}/found").count()
        == 2
    )


def test_imports_count_documents_not_rows(spark, awkward_dir, target):
    docs, tokens = (
        read_table(spark, awkward_dir, name)
        for name in ("parsed_docs", "parsed_tokens")
    )
    nested = import_nested(docs, "old", ["ner"], target)
    flat = import_flat(tokens, "old", ["pos"], target)
    assert (nested.documents_read, flat.documents_read) == (
        docs.count(),
        tokens.select("doc_id").distinct().count(),
    )
    assert (
        flat.rows_written["pos"]
        == target.read("old_flat_part_of_speech").count()
        == tokens.distinct().count()
    )


def test_read_table_rejects_missing_nested_field(spark, awkward_dir, tmp_path):
    docs = read_table(spark, awkward_dir, "parsed_docs")
    invalid_df = docs.selectExpr(
        "* EXCEPT (entities)",
        "arrays_zip(entities.start_char, entities.end_char) AS entities",
    )
    invalid_df.write.parquet(f"{tmp_path}/parsed_docs.parquet")
    with pytest.raises(MissingColumnError, match="entities.entity_type"):
        read_table(spark, str(tmp_path), "parsed_docs")


def test_cli_annotate_export_load_csv_round_trip(spark, awkward_dir, target, tmp_path):
    (tmp_path / "a.csv").write_text('id,body\n007,"Ada\nin 1,000"\n8\n')
    target_args = ["--namespace", target.name, "--location", target.location]
    source_args = [
        "notes",
        "--path",
        str(tmp_path),
        "--format",
        "csv",
        "--id-column",
        "id",
        "--text-column",
        "body",
    ]
    main(
        [
            "annotate",
            *source_args,
            "--tasks",
            "ner",
            "--resources",
            awkward_dir,
            *target_args,
        ]
    )
    main(
        [
            "export",
            f"{tmp_path}/out",
            "--table",
            f"{target.name}.notes_rules_named_entities",
        ]
    )
    main(["load", f"{tmp_path}/out", "--task", "ner", "--table", "copy", *target_args])
    assert_rows_equal(
        target.read("copy"),
        [("007", "Ada", "ORG", 0, 3), ("007", "1,000", "CARDINAL", 7, 12)],
    )
    assert_rows_equal(
        target.read("notes_rules_set_aside"),
        [("a.csv", None, "8", "wrong_field_count")],
    )


def test_cli_reports_invalid_settings(spark, capsys):
    with pytest.raises(SystemExit):
        main(
            "annotate notes --id-column id --text-column body --tasks ner --namespace results".split()
        )
    assert "needs resources" in capsys.readouterr().err
