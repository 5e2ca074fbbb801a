"""Tests that aggregating training arcs by compact keys yields the same examples as aggregating by their attributes."""

import re

from pyspark.sql.functions import expr

from tests.helpers import make_dataframe, collect_sorted_rows
from wordmill.learning import spanning_trees
from wordmill.learning.learners import Classifier
from wordmill.learning.spanning_trees import TreeParser
from wordmill.runtime.storage import materialize


def test_candidate_arcs_are_aggregated_by_key_instead_of_text(
    spark, monkeypatch, capsys
):
    sentence = [
        ("Ada", "PROPN", 2, "nsubj"),
        ("saw", "VERB", 0, "root"),
        ("it", "PRON", 2, "obj"),
        ("!", None, 2, "x"),
    ]
    languages = enumerate(("en", "en", "de", None))
    rows = [
        (key, 1, num, lang, *word)
        for key, lang in languages
        for num, word in enumerate(sentence, 1)
    ]
    schema = "doc_key long, sentence_num long, word_num long, lang string, word string, upos string"
    materialized, examples = [], {}

    def materialize_spy(df, purpose):
        df.explain()
        materialized.append(result_df := materialize(df, purpose))
        return result_df

    monkeypatch.setattr(spanning_trees, "materialize", materialize_spy)
    monkeypatch.setattr(
        Classifier,
        "train",
        lambda df, **options: examples.setdefault(options["iterations"], df),
    )
    TreeParser.train(make_dataframe(spark, rows, f"{schema}, head long, deprel string"))

    assert re.search(
        r"Exchange hashpartitioning\(word_key#\d+L, head_key#\d+L, side",
        capsys.readouterr().out,
    )
    is_gold_head = expr("string(word.right_head = head.word_num)")
    arcs_df = spanning_trees._sample_training_arcs(materialized[0])
    expected_df = spanning_trees._build_weighted_examples(
        arcs_df, TreeParser._ARC_TEMPLATES, is_gold_head
    )
    assert collect_sorted_rows(examples[25]) == collect_sorted_rows(expected_df)
    assert (
        sorted(weight for *_, weight in collect_sorted_rows(expected_df))
        == [1] * 32 + [2] * 16
    )
