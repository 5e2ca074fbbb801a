"""Test the learned tokenizer's word boundaries. All sentences, handles and URLs here are synthetic."""

import json
import random
from pathlib import Path

import pytest

from tests import awkward, brute_force, held_out
from tests.helpers import (
    assert_rows_equal,
    documents,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from wordmill import Resources, Source
from wordmill.learning.tokenizer import Tokenizer
from wordmill.plans.backends import RulesBackend
from wordmill.plans.words import store_words, train_tokenizer
from wordmill.queries.training import tokenize_with_learned_model
from wordmill.sources.catalog import Namespace
from wordmill.sources.tables import declared_schema, read_table

TEXTS = [
    *awkward.HANDWRITTEN_TEXTS,
    *map(awkward.text, map(random.Random, range(200))),
    "x" * 400_000,
    "a. " * 100_000,
]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    train_tokenizer(read_table(spark, f"{data_root}/sf0.1", "treebank"), model_dir)
    return f"{model_dir}/tokens"


def test_abbreviations_clitics_and_urls_are_single_tokens(spark, folder):
    expected = {
        "Mr. Lee didn’t go, did he?!": "Mr. Lee did n’t go , did he ?!",
        "At 21:45 we met Ada-Lee... #plan 👍🏽": "At 21:45 we met Ada-Lee ... #plan 👍🏽",
        '"It cost $1,500." @vote_7 https://a.example/4f': '" It cost $ 1,500 . " @vote_7 https://a.example/4f',
        "Йкюш жзг, 係偳。": "Йкюш жзг , 係偳 。",
    }
    words = (
        Tokenizer.load(spark, folder)
        .segment(documents(spark, *expected))
        .toArrow()
        .to_pylist()
    )
    words_by_doc = sorted(held_out.group_rows(words, "doc_key", "token_num").items())
    assert [
        " ".join(word["word"] for word in words) for _, words in words_by_doc
    ] == list(expected.values())
    scores = json.loads(Path(folder, "scores.json").read_text())
    assert scores["learned"]["f1"] > 0.995 > scores["rule"]["f1"]


def test_tokens_cover_edge_case_texts_regardless_of_batch_size(spark, folder):
    words = Tokenizer.load(spark, folder).segment(documents(spark, *TEXTS))
    arrow_table = words.toArrow()
    words_by_doc = held_out.group_rows(arrow_table.to_pylist(), "doc_key", "token_num")
    for doc_key, text in enumerate(TEXTS, 1):
        held_out.assert_words_cover_text(text, words_by_doc[doc_key])
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}
    ):
        sort_keys = [("doc_key", "ascending"), ("token_num", "ascending")]
        assert words.select("*").toArrow().sort_by(sort_keys) == arrow_table.sort_by(
            sort_keys
        )
    assert (
        words._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    )


def test_empty_training_set_falls_back_to_rule_based_tokenization(spark, tmp_path):
    tokenizer = Tokenizer.train(
        make_dataframe(spark, [], declared_schema("treebank"))
    ).saved(spark, str(tmp_path))
    words = tokenizer.segment(documents(spark, *TEXTS[:-1]))
    expected = [
        (doc_key, sentence_num, word_num, *token)
        for doc_key, text in enumerate(TEXTS[:-1], 1)
        for sentence_num, sentence in enumerate(brute_force.sentences(text, set()), 1)
        for word_num, token in enumerate(sentence, 1)
    ]
    assert_rows_equal(
        words.select(
            "doc_key", "sentence_num", "word_num", "word", "start_char", "end_char"
        ),
        expected,
    )


def test_stored_words_are_tagged_without_retokenizing(
    spark, data_root, folder, tmp_path
):
    notes = [(1, "Dr. Lee left. The end"), (None, "nameless")]
    target = Namespace.scratch(spark)
    make_dataframe(spark, notes, "id int, body string").write.parquet(f"{tmp_path}/in")
    words = store_words(
        Source("notes", "id", "body", f"{tmp_path}/in"),
        Tokenizer.load(spark, folder),
        target,
    )
    result_df = RulesBackend(Resources(spark, f"{data_root}/sf0.001")).annotate_words(
        words, ["pos"]
    )["pos"]
    assert_rows_equal(
        result_df.filter("upos IN ('PROPN', 'DET')").select("word_id", "word"),
        [("1_1_2", "Lee"), ("1_2_1", "The")],
    )
    assert collect_sorted_rows(target.read("notes_set_aside")) == [
        (None, None, "nameless", "null_id")
    ]


def test_word_boundary_scores_on_held_out_words_and_posts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = held_out.word_boundary_scores(
        tokenize_with_learned_model(spark, data_dir).toArrow().to_pylist(), data_dir
    )
    assert scores["words"] > 0.99 > scores["words by rule"], scores
    assert scores["missed by rule"] > 0.85 and scores["titles in posts"] > 0.95, scores
