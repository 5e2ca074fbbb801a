"""Test word vectors on the posts dataset and on text generated from a small synthetic grammar."""

import random

import numpy as np
import pytest

from tests import held_out
from tests.helpers import documents, make_dataframe, override_spark_conf
from wordmill.learning.vectors import SHARD_WORDS_SETTING, WordVectors
from wordmill.queries.training import learn_word_vectors
from wordmill.runtime.joins import BROADCAST_LIMIT_SETTING

WORDS_BY_TAG = {
    tag: [f"w{i}" for i in range(offset, 90, 3)]
    for offset, tag in enumerate(["NOUN", "VERB", "ADJ"])
}


def test_vectors_separate_pos_tags_by_context_regardless_of_shard_size(spark, tmp_path):
    rng = random.Random(0)
    patterns = [
        "the ADJ NOUN VERB a NOUN .",
        "NOUN of NOUN will VERB",
        "it is very ADJ !",
    ]
    texts = [
        " ".join(rng.choice(WORDS_BY_TAG.get(slot, [slot])) for slot in pattern.split())
        for pattern in patterns * 300
    ]
    corpus = documents(spark, *texts, "", "the Once !", "the alike !").union(
        documents(spark, "alone", " ", lang="xx")
    )
    baseline = {
        row.form: row.vector
        for row in WordVectors.learn(corpus, 16, n_landmarks=9).table.collect()
    }
    with override_spark_conf(
        spark, {SHARD_WORDS_SETTING: 10, BROADCAST_LIMIT_SETTING: 0}
    ):
        vectors = WordVectors.learn(corpus, 16, n_landmarks=9).saved(
            spark, str(tmp_path)
        )
        examples = [
            ("en", form.upper(), tag)
            for tag, forms in WORDS_BY_TAG.items()
            for form in forms[:5]
        ]
        rows = vectors.suggest_tags(
            make_dataframe(spark, examples, "lang string, word string, upos string")
        ).collect()

    by_form = {row.form: row for row in rows}
    assert len(rows) == len(baseline) == 102
    assert all(
        row.vector == pytest.approx(baseline[row.form], abs=1e-6) for row in rows
    )
    assert all(
        by_form[form].predicted_upos == tag
        for tag, forms in WORDS_BY_TAG.items()
        for form in forms
    )
    assert by_form["once"][2:] == by_form["alike"][2:] and np.linalg.norm(
        baseline["once"]
    ) == pytest.approx(1)
    assert by_form["alone"] == ("xx", "alone", 1, [0] * 16, None)


def test_vectors_cover_posts_vocabulary_without_reducing_tagger_accuracy(
    spark, data_root, caplog
):
    data_dir = f"{data_root}/sf0.01"
    with caplog.at_level("INFO", "wordmill.learning.learners"):
        rows = learn_word_vectors(spark, data_dir).toArrow().to_pylist()
    scores = held_out.word_vector_scores(rows, data_dir)
    assert scores["en neighbours"] > 0.95 and scores["en unseen"] > 0.9, scores
    assert all(
        row["predicted_upos"] for row in rows if row["lang"] in ("de", "en", "es", "fr")
    )
    ((_, logged_scores),) = [
        record.args
        for record in caplog.records
        if record.name == "wordmill.learning.learners"
    ]
    assert logged_scores["with_vectors"] >= logged_scores["without_vectors"] > 0.9
