"""Tests that the learned models avoid unnecessary shuffles and recomputation."""

from pyspark.sql.functions import col, lag

from tests.helpers import assert_rows_equal, make_dataframe, override_spark_conf
from wordmill.functions.features import feature_value
from wordmill.learning.features import sentence_window, word_shape
from wordmill.learning.learners import Classifier
from wordmill.learning.retokenize import retokenize
from wordmill.operators.segment import BLOCK_CHUNKS_SETTING, number_sentences
from wordmill.sources.tables import declared_schema


def test_sentence_numbering_and_window_share_one_shuffle(spark, capsys):
    rows = [(doc, num, num in (1, 6, 7)) for doc in (1, 2) for num in range(1, 10)]
    tokens_df = make_dataframe(
        spark, rows, "doc_key long, token_num long, opens_sentence boolean"
    )
    with override_spark_conf(spark, {BLOCK_CHUNKS_SETTING: 2}):
        words_df = number_sentences(tokens_df).withColumn(
            "previous", lag("token_num").over(sentence_window())
        )
    words_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    positions = [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1), (3, 1), (3, 2), (3, 3)]
    expected = [
        (doc, num, is_start, *positions[num - 1], None if is_start else num - 1)
        for doc, num, is_start in rows
    ]
    assert_rows_equal(words_df, expected)


def test_training_runs_one_gradient_task_per_core_when_partitions_are_small(spark):
    sc = spark.sparkContext
    n_cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    examples_df = spark.range(5_000 * (n_cores + 1) ** 2).selectExpr(
        "array(id % 2) AS features", "string(id % 2) AS label"
    )
    sc.setLocalProperty("spark.jobGroup.id", "fit")
    try:
        classifier = Classifier.train(examples_df, iterations=2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("fit")))
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in last_job.stageIds)
        == n_cores
    )
    assert_rows_equal(
        classifier.predict(examples_df.distinct(), "guess"), [("0", "0"), ("1", "1")]
    )


def test_retokenize_preserves_words_when_tokenization_matches_gold(spark):
    words = [
        ("Ada", True, "Ada", "PROPN", "NNP", None, 2, "nsubj", "B-PERSON"),
        ("left", False, "leave", "VERB", "VBD", "Tense=Past", 0, "root", "O"),
        (".", True, ".", "PUNCT", ".", None, 2, "punct", "O"),
    ]
    rows = [(1, 1, "en", "train", words), (2, 1, "en", "train", [])]
    sentences = retokenize(
        make_dataframe(spark, rows, declared_schema("treebank"))
    ).collect()
    assert {sentence.sentence_id: sentence.words for sentence in sentences} == {
        1: words,
        2: [],
    }


def test_word_shape_matches_patterns_for_plain_words_and_punctuation(spark):
    shapes = {
        "a": "x",
        "zoo": "x",
        "é": "x",
        "a://b": "link",
        "Zoo": "Xx",
        "USA": "XX",
        "$1,5": "$0",
        "2024": "0000",
    }
    shapes |= {punct: punct for punct in (".", ",", "{", "`", "...", "")}
    words_df = make_dataframe(spark, [(word,) for word in shapes], "word string")
    assert_rows_equal(words_df.select("word", word_shape(col("word"))), shapes.items())


def test_feature_value_ignores_substring_matches_in_other_features(spark):
    expected = {
        "Type=a": "a",
        "PronType=b": None,
        "X=Type=c": None,
        "Type=d|Type=e|PronType=f": "e",
        "Case=g": None,
    }
    words_df = make_dataframe(spark, [(feats,) for feats in expected], "feats string")
    assert_rows_equal(
        words_df.select("feats", feature_value(col("feats"), "Type")), expected.items()
    )
