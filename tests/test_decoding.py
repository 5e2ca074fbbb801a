"""Tests for decoders against brute-force enumeration, and for their models on held-out and degenerate sentences."""

import time
from itertools import pairwise

import numpy as np
import pytest

from tests import held_out
from tests.awkward import write_table
from tests.helpers import collect_sorted_rows
from tests.test_learning import treebank
from wordmill.learning.learners import Classifier
from wordmill.learning.spanning_trees import N_NEGATIVE_HEADS, TreeParser
from wordmill.queries import training

DECODERS = [
    (training.decode_spanning_trees, held_out.tree_scores),
    (training.decode_tag_sequences, held_out.tag_sequence_scores),
    (training.decode_entity_spans, held_out.entity_span_scores),
]


def generate_scores(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return random scores, using small integers half the time to produce ties."""
    return (
        rng.integers(-2, 3, shape).astype(float)
        if rng.random() < 0.5
        else rng.normal(size=shape)
    )


def test_long_training_sentence_yields_all_gold_arcs_and_bounded_negative_samples(
    spark, monkeypatch
):
    def sum_weights_by_label(examples, **options):
        return dict(examples.groupBy("label").sum("weight").collect())

    n_words = 8000
    words_df = spark.range(1, n_words + 1).selectExpr(
        *(
            "1L AS doc_key",
            "1L AS sentence_num",
            "id AS word_num",
            "'en' AS lang",
            "'dog' AS word",
            "'NOUN' AS upos",
        ),
        *("int(id > 1) AS head", "if(id > 1, 'conj', 'root') AS deprel"),
    )
    monkeypatch.setattr(Classifier, "train", sum_weights_by_label)
    weights = TreeParser.train(words_df)
    assert weights.arcs["true"] == n_words and weights.relations == {
        "conj": n_words - 1
    }
    assert (
        2 * N_NEGATIVE_HEADS * n_words
        < weights.arcs["false"]
        <= (3 * N_NEGATIVE_HEADS + 1) * n_words
    )


@pytest.mark.parametrize(
    ("decoder", "floors"),
    list(zip(DECODERS, [[0.96, 0.95, 0.85], [0.96], [0.75]], strict=True)),
)
def test_held_out_scores_meet_thresholds_and_baseline(
    spark, data_root, caplog, decoder, floors
):
    (query, measure), data_dir = decoder, f"{data_root}/sf0.01"
    with caplog.at_level("INFO", "wordmill.learning.learners"):
        scores = measure(query(spark, data_dir).toArrow().to_pylist(), data_dir)
    assert all(
        score > threshold
        for score, threshold in zip(scores.values(), floors, strict=True)
    ), scores
    ((_, logged_metrics),) = [
        record.args
        for record in caplog.records
        if record.name == "wordmill.learning.learners"
    ]
    assert next(iter(logged_metrics.values())) == pytest.approx(
        next(iter(scores.values()))
    )
    metric_names = [name for name in logged_metrics if not name.startswith("baseline_")]
    assert all(
        logged_metrics[name] >= logged_metrics[f"baseline_{name}"]
        for name in metric_names
    ), logged_metrics


@pytest.mark.parametrize(("query", "measure"), DECODERS)
def test_decodes_long_sentence_in_unseen_language_after_training_on_one_word(
    spark, tmp_path, query, measure
):
    def make_words(*forms: str) -> list[tuple]:
        return [
            (form, True, None, "X", None, None, head, "dep" if head else "root", "O")
            for head, form in enumerate(forms)
        ]

    held_out_rows = [
        (2, 2, "el", "test", make_words(*["ΟΔΟΣ", "😀", "x"] * 100)),
        (3, 2, "el", "test", make_words("Oh")),
    ]
    write_table(
        tmp_path, "treebank", [(1, 1, "en", "train", make_words("Oh")), *held_out_rows]
    )
    measure(query(spark, str(tmp_path)).toArrow().to_pylist(), str(tmp_path))


@pytest.mark.parametrize(
    ("query", "other_labels"),
    [
        (training.decode_spanning_trees, {"head": 0, "deprel": "root"}),
        (training.decode_tag_sequences, {"upos": "INTJ"}),
        (training.decode_entity_spans, {"entity_tag": "B-ORG", "upos": "PROPN"}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_root, tmp_path, query, other_labels
):
    def make_relabelled_copy(sentence: dict) -> dict:
        words = [word | other_labels for word in sentence["words"]]
        return sentence | {"sentence_id": ~sentence["sentence_id"], "words": words}

    training_fold, test_fold = (
        treebank(f"{data_root}/sf0.001", fold) for fold in ("train", "test")
    )
    write_table(
        tmp_path,
        "treebank",
        [*training_fold, *test_fold, *map(make_relabelled_copy, test_fold)],
    )
    rows = collect_sorted_rows(query(spark, str(tmp_path)))
    original_rows = sorted(row for row in rows if row[0] >= 0)
    assert original_rows and original_rows == sorted(
        (~row[0], *row[1:]) for row in rows if row[0] < 0
    )
