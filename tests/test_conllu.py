import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.awkward import write_table
from tests.helpers import assert_rows_equal, collect_sorted_rows, override_spark_conf
from wordmill.queries.files import exchange_conllu
from wordmill.sources.conllu import read_conllu, write_conllu
from wordmill.sources.tables import read_table


def test_writes_edge_case_words_without_quoting_or_escaping(spark, tmp_path):
    words = [
        ("#", False, None, "SYM", "", None, 2, "dep", "O"),
        ('"😀\t"', True, "a\r\nb", "X", "FW", "A=b|C=d", 0, "root", "B-ORG"),
        ("_", True, "_", "PUNCT", None, None, 2, "punct", "I-ORG"),
    ]
    write_table(
        tmp_path,
        "treebank",
        [(1, 7, "01", "train", words), (-2, 7, "a/b", "test", words)],
    )
    expected_lines = (
        '# passage_id = 7\n# text = #"😀 " _\n'
        "1\t#\t_\tSYM\t_\t_\t2\tdep\t_\tNER=O|SpaceAfter=No\n"
        '2\t"😀 "\ta  b\tX\tFW\tA=b|C=d\t0\troot\t_\tNER=B-ORG\n'
        "3\t_\t_\tPUNCT\t_\t_\t2\tpunct\t_\tNER=I-ORG"
    )
    assert_rows_equal(
        exchange_conllu(spark, str(tmp_path)),
        [
            (1, 7, "01", "train", 3, f"# sent_id = 1\n{expected_lines}"),
            (-2, 7, "a/b", "test", 3, f"# sent_id = -2\n{expected_lines}"),
        ],
    )


def test_treebank_round_trip_preserves_schema_and_rows(spark, data_root, tmp_path):
    treebank_df = read_table(spark, f"{data_root}/sf0.001", "treebank")
    write_conllu(treebank_df, f"{tmp_path}/out")
    assert all(
        path.read_text().endswith("\n\n")
        for path in tmp_path.glob("out/lang=*/fold=*/part-*")
    )
    reloaded_df = read_conllu(spark, f"{tmp_path}/out").select(*treebank_df.columns)
    assert reloaded_df.dtypes == treebank_df.dtypes
    assert_rows_equal(reloaded_df, collect_sorted_rows(treebank_df))


def test_reads_third_party_files_and_rejects_truncated_lines(spark, tmp_path):
    partition_dir = tmp_path / "lang=fr" / "fold=train"
    partition_dir.mkdir(parents=True)
    lines = [
        "1-2 au _ _ _ _ _ _ _ _",
        "1 à à ADP _ _ 2 case _ _",
        "2 le le DET _ _ 0 root _ _",
    ]
    lines = [line.replace(" ", "\t") for line in lines]
    (partition_dir / "a.conllu").write_bytes(
        "\r\n".join(["# sent_id = s-1", *lines, "", *lines]).encode("utf-8-sig")
    )
    sentences_df = read_conllu(spark, str(tmp_path))
    assert_rows_equal(
        sentences_df.select("words.form", "words.entity_tag"),
        [(["à", "le"], ["O", "O"])] * 2,
    )
    assert [row.ranges for row in sentences_df.collect()] == [[(1, 2, "au")]] * 2
    assert sentences_df.select("passage_id").distinct().count() == 2

    # This line is intentionally truncated.
    (partition_dir / "b.conllu").write_text("1\tà\tà\tADP\n")
    with pytest.raises(PySparkException, match="ten fields"):
        read_conllu(spark, str(tmp_path)).collect()


def test_empty_treebank_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "treebank", [])
    assert exchange_conllu(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_unpartitioned_directory_and_splits_large_files(
    spark, tmp_path, line_end
):
    blocks = [
        f"# sent_id = {n}\n1\tw{n}\t_\tX\t_\t_\t0\troot\t_\t_\n\n".replace(
            "\n", line_end
        )
        for n in range(300)
    ]
    (tmp_path / "large.conllu").write_bytes("".join(blocks[1:]).encode())
    (tmp_path / "fr_gsd-ud-dev.conllu").write_text(blocks[0].replace("\r", ""))
    (tmp_path / "README.md").write_text("No sentences here.")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 1013}):
        sentences_df = read_conllu(spark, str(tmp_path), lang="de")
        expected = [
            (n, *(("de", "train") if n else ("fr", "dev")), [f"w{n}"])
            for n in range(300)
        ]
        assert_rows_equal(
            sentences_df.select("sentence_id", "lang", "fold", "words.form"), expected
        )
        assert (
            max(
                count
                for _, count in sentences_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 30
        )
