"""End-to-end CLI tests covering all learned pipeline stages. All posts are synthetic."""

from collections import defaultdict

import pytest

from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from tests.test_learning import assert_single_rooted_tree
from wordmill.cli import main
from wordmill.learning.spanning_trees import PIECE_WORDS_SETTING

POSTS = [
    (1, "Dr. Plicad Hehald opened the small market with the team."),
    (2, "Der Waklal belkiert den Gazwaußer."),
    (3, "We support the good plan " * 30),
    (4, " "),
]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("chain")
    make_dataframe(spark, POSTS, "id int, body string").write.parquet(
        f"{work_dir}/notes"
    )
    corpus_args = f"posts --path {data_root}/sf0.001/posts.parquet --id-column post_id --text-column message"
    main(
        f"vectors {corpus_args} --language-column lang --namespace chain --model {work_dir}/models".split()
    )
    training_flags = "--learn-tokens --learn-languages --learn-sentences --decode"
    main(
        f"train {data_root}/sf0.01 --tasks pos depparse ner {training_flags} --model {work_dir}/models".split()
    )
    return work_dir


def annotate(work_dir, options: str) -> None:
    source_args = f"notes --path {work_dir}/notes --id-column id --text-column body"
    main(
        f"annotate {source_args} --namespace chain --model {work_dir}/models {options}".split()
    )


def test_learned_backend_produces_tags_parses_and_entities_without_language_column(
    spark, data_root, folder
):
    options = f"--backend learned --learned-sentences --tasks pos depparse ner --resources {data_root}/sf0.001"
    with override_spark_conf(spark, {PIECE_WORDS_SETTING: 12}):
        annotate(folder, options)
    tags_df = (
        spark.table("chain.notes_learned_part_of_speech")
        .filter("start_char = 0")
        .select("lang", "word", "upos")
    )
    assert_rows_equal(
        tags_df, [("en", "Dr.", "PROPN"), ("de", "Der", "DET"), ("en", "We", "PRON")]
    )
    assert ("1", "Plicad Hehald", "PERSON", 4, 17) in collect_sorted_rows(
        spark.table("chain.notes_learned_named_entities")
    )

    arcs_by_sentence = defaultdict(list)
    for arc in sorted(spark.table("chain.notes_learned_depparse").collect()):
        arcs_by_sentence[arc.identifier, arc.sentence_num].append(arc)
    for arcs in arcs_by_sentence.values():
        assert_single_rooted_tree(
            [int(arc.head_num) for arc in arcs], [arc.relation for arc in arcs]
        )
    assert (
        sum(map(len, arcs_by_sentence.values())) == 11 + 6 + 150
        and max(map(len, arcs_by_sentence.values())) > 12
    )
    first_arcs = [(arc.relation, arc.head_text) for arc in arcs_by_sentence["1", 1][:4]]
    assert first_arcs == [
        ("compound", "Plicad"),
        ("nsubj", "opened"),
        ("flat", "Plicad"),
        ("ROOT", "opened"),
    ]


def test_detected_backend_uses_learned_tokens_and_language_threshold(
    spark, data_root, folder
):
    options = f"--backend detected --min-language-fit 1 --tasks pos ner sentiment --resources {data_root}/sf0.001"
    annotate(folder, options)
    tags_df = (
        spark.table("chain.notes_detected_part_of_speech")
        .filter("start_char = 0")
        .select("lang", "word")
    )
    assert_rows_equal(tags_df, [("und", "Dr."), ("und", "Der"), ("und", "We")])
    assert spark.table("chain.notes_detected_sentiment").count() == len(POSTS)
