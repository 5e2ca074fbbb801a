import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from wordmill import schemas
from wordmill.operators.documents import select_csv_documents
from wordmill.plans.loading import LoadReport, load_results
from wordmill.sources import csv_files
from wordmill.sources.catalog import Namespace

EDGE_CASE_VALUES = [
    "007",
    "NA",
    "null",
    " x ",
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
    "\\",
    '\\"',
    "#",
    "😀",
]


def test_export_round_trip(spark, tmp_path):
    rows = [(value, value, None, -1, 2**63 - 1) for value in EDGE_CASE_VALUES]
    csv_files.write_csv(
        make_dataframe(spark, [*rows, ("e", "", "", None, None)], schemas.ENTITIES),
        f"{tmp_path}/out",
    )
    reloaded_df = csv_files.read_exported_csv(
        spark, f"{tmp_path}/out", schemas.ENTITIES
    )
    assert_rows_equal(reloaded_df, [*rows, ("e", None, None, None, None)])
    files = [
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in tmp_path.glob("out/*.csv")
    ]
    assert sorted(
        record["text"] for file in files for record in csv.DictReader(file)
    ) == sorted([*EDGE_CASE_VALUES, ""])


@pytest.mark.parametrize(
    "record", ["1,Ada,PERSON,x,3", "1,Ada,PERSON,0", "1,Ada,PERSON,0,3,9"]
)
def test_read_exported_csv_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"{','.join(schemas.ENTITIES.names)}\n{record}\n")
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="MALFORMED|FAILED_READ_FILE"
    ):
        csv_files.read_exported_csv(spark, str(tmp_path), schemas.ENTITIES).collect()


@pytest.mark.parametrize("whole_file_limit", [0, 10**6])
def test_reads_records_written_by_csv_module(spark, tmp_path, whole_file_limit):
    records = [
        ["id", "text"],
        *(
            [str(n), value * (n % 4 * 9 + 1)]
            for n, value in enumerate(EDGE_CASE_VALUES * 3)
        ),
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    (tmp_path / "notes.txt").write_text("id,text\n1,not a CSV file\n")
    conf = {
        csv_files.WHOLE_FILE_LIMIT_SETTING: whole_file_limit,
        "spark.sql.files.maxPartitionBytes": 37,
    }
    with override_spark_conf(spark, conf):
        selected_df = csv_files.select_columns_by_header(
            csv_files.read_records(spark, str(tmp_path)), identifier="id", text="text"
        )
        assert_rows_equal(
            selected_df.select("identifier", "text", "reason"),
            [(*record, None) for record in records[1:]],
        )


def test_invalid_files_and_records_have_rejection_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "text,id\nfine,1\nshort\ntoo,many,fields\nnameless,\n"
    )
    (tmp_path / "b.csv").write_text("id,caption\n1,x\n2,y\n")
    docs_df = select_csv_documents(
        csv_files.read_records(spark, str(tmp_path)), "id", "text"
    )
    assert_rows_equal(
        docs_df,
        [
            ("a.csv", "1", "fine", None),
            ("a.csv", None, "short", "wrong_field_count"),
            ("a.csv", None, "too,many,fields", "wrong_field_count"),
            ("a.csv", None, "nameless", "null_id"),
            ("b.csv", None, "id,caption", "missing_column"),
        ],
    )


def test_malformed_record_rejects_only_its_own_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text("any header\n007,NA,ORG,+1,\n")
    (tmp_path / "bad.csv").write_text(
        "any header\n1,Ada,PERSON,0,3\n1,Ada,PERSON,0,3.0\n"
    )
    namespace = Namespace.scratch(spark)
    assert load_results(
        str(tmp_path), schemas.ENTITIES, namespace, "found"
    ) == LoadReport(rows_loaded=1, files_rejected=1)
    assert_rows_equal(namespace.read("found"), [("007", "NA", "ORG", 1, None)])
    assert_rows_equal(
        namespace.read("found_rejected_files"),
        [("bad.csv", "not_an_integer", "1,Ada,PERSON,0,3.0", 1)],
    )


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_dataframe(
        spark, [("../outside.csv", "id,text")], "file_name string, csv_text string"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="not a plain"):
        csv_files.unpack_files(files_df, f"{tmp_path}/inside")
    assert not (tmp_path / "outside.csv").exists()


def read_selected_columns(spark, input_dir, whole_file_limit):
    conf = {
        csv_files.WHOLE_FILE_LIMIT_SETTING: whole_file_limit,
        "spark.sql.files.maxPartitionBytes": 64,
    }
    with override_spark_conf(spark, conf):
        return collect_sorted_rows(
            csv_files.select_columns_by_header(
                csv_files.read_records(spark, str(input_dir)), identifier="id", text="t"
            )
        )


def test_whole_file_and_split_reads_parse_or_reject_every_record_identically(
    spark, tmp_path
):
    # These files have intentionally malformed quoting.
    (tmp_path / "stray.csv").write_text('id,t\n1,a 5" disk\n2,b\n3,"c\nd"\n')
    (tmp_path / "unclosed.csv").write_text('id,t\n1,"a"b\n2,"open\n3,""\n4,d\r')
    (tmp_path / "_hidden.csv").write_text("id,t\n1,a\n")
    (tmp_path / "empty.csv").touch()
    random_chars = random.Random(0).choices(
        ['"', '"', ",", ",", "\n", "\n", "\r", "a", "a"], k=1500
    )
    (tmp_path / "noise.csv").write_bytes(f"id,t\n{''.join(random_chars)}".encode())
    whole_file_rows = read_selected_columns(spark, tmp_path, 10**6)
    assert whole_file_rows == read_selected_columns(spark, tmp_path, 0)
    assert sum(
        row[4].count("a") for row in whole_file_rows if row[0] == "noise.csv"
    ) == random_chars.count("a")
    assert {
        (name, reason or text)
        for name, _, text, reason, _ in whole_file_rows
        if name != "noise.csv"
    } == {
        *(("stray.csv", text) for text in ('a 5" disk', "b", "c\nd")),
        *(("unclosed.csv", text) for text in ("bad_quoting", None, "d")),
        ("_hidden.csv", "hidden_file"),
        ("empty.csv", "empty_file"),
    }
    assert [
        row[4] for row in whole_file_rows if row[0] == "unclosed.csv" and row[3]
    ] == ['1,"a"b', '2,"open']


def test_loads_record_larger_than_whole_file_limit(spark, tmp_path):
    large_text = ("x" * (2**20 - 1) + "\n") * 33
    (tmp_path / "a.csv").write_text(
        f'identifier,text,type,start_char,end_char\n1,"{large_text}",ORG,0,5\n2,b,GPE,1,2\n'
    )
    namespace = Namespace.scratch(spark)
    load_results(str(tmp_path), schemas.ENTITIES, namespace, "mentions")
    assert_rows_equal(
        namespace.read("mentions").selectExpr("type", "length(text)"),
        [("ORG", len(large_text)), ("GPE", 1)],
    )


def test_oversized_record_raises_error_with_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGEST_ROW_BYTES", 20)
    (tmp_path / "a.csv").write_text('id,t\n1,"open\n' + "2,b\n" * 9 + '3,shut"\n4,d\n')
    with pytest.raises(ValueError, match="a.csv has a record of 52 bytes"):
        read_selected_columns(spark, tmp_path, 0)


def test_unpacks_and_reads_files_with_special_characters_in_names(spark, tmp_path):
    file_names = [
        "_a.csv",
        ".b.csv",
        "c: 5%+[x].csv",
        "escaped-name-d%41.csv",
        "é f.csv",
    ]
    files = [(name, "id,t\n1,a") for name in file_names] + [("_none.csv", "")]
    csv_files.unpack_files(
        make_dataframe(spark, files, "file_name string, csv_text string"), str(tmp_path)
    )
    reason_by_file = {
        row[0]: row[3] for row in read_selected_columns(spark, tmp_path, 10**6)
    }
    assert reason_by_file == dict.fromkeys(file_names) | {"_none.csv": "empty_file"}
