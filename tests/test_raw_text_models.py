"""Tests for the learned models on raw text, evaluated by character span in plain Python."""

import hashlib
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)
from tests.test_learning import assert_single_rooted_tree, f1, treebank
from wordmill.learning.retokenize import retokenize
from wordmill.queries import inputs, training
from wordmill.queries.sql import read_sql
from wordmill.sources.tables import declared_schema


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    """Return a data directory with enough labelled data for training and a small posts table."""
    tmp_dir = tmp_path_factory.mktemp("raw-text")
    for table in (
        "treebank",
        "rated_posts",
        "cue_words",
        "polarity",
        "lexicon",
        "suffix_rules",
        "posts",
    ):
        scale_factor = "sf0.001" if table == "posts" else "sf0.01"
        (tmp_dir / f"{table}.parquet").symlink_to(
            f"{data_root}/{scale_factor}/{table}.parquet"
        )
    return str(tmp_dir)


def test_retokenize_aligns_labels_with_raw_text_tokens(spark):
    words = [
        ("Mr.", True, "Mr.", "PROPN", "NNP", None, 2, "compound", "B-PERSON"),
        ("Lee", True, "Lee", "PROPN", "NNP", None, 5, "nsubj", "I-PERSON"),
        ("did", False, "do", "AUX", "VBD", None, 5, "aux", "O"),
        ("n’t", True, "not", "PART", "RB", None, 5, "advmod", "O"),
        ("go", False, "go", "VERB", "VB", None, 0, "root", "O"),
    ]
    (sentence,) = retokenize(
        make_dataframe(
            spark, [(1, 1, "en", "train", words)], declared_schema("treebank")
        )
    ).collect()
    assert sentence.words == [
        ("Mr", False, None, "PROPN", "NNP", None, 3, "compound", "B-PERSON"),
        (".", True, None, "PUNCT", None, None, 1, "punct", "I-PERSON"),
        ("Lee", True, "Lee", "PROPN", "NNP", None, 7, "nsubj", "I-PERSON"),
        ("didn", False, None, "AUX", "VBD", None, 7, "aux", "O"),
        ("’", False, None, "PUNCT", None, None, 4, "punct", "O"),
        ("t", True, None, "PART", "RB", None, 4, "dep", "O"),
        ("go", False, "go", "VERB", "VB", None, 0, "root", "O"),
    ]


def test_end_to_end_pipeline_on_held_out_text(spark, data_dir, caplog):
    texts, gold = defaultdict(str), []
    for sentence in sorted(
        treebank(data_dir, "test"), key=lambda sentence: sentence["sentence_id"]
    ):
        gold.append([])
        for num, word in enumerate(sentence["words"], 1):
            passage_id, start = sentence["passage_id"], len(
                texts[sentence["passage_id"]]
            )
            texts[passage_id] += word["form"] + " " * word["space_after"]
            position = {
                "passage_id": passage_id,
                "start_char": start,
                "end_char": start + len(word["form"]),
            }
            gold[-1].append(
                word
                | position
                | {"head_num": word["head"] or num, "relation": word["deprel"]}
            )

    with caplog.at_level("INFO", "wordmill.plans.learned"):
        result_df = training.annotate_heldout_text(spark, data_dir).orderBy(
            "passage_id", "start_char"
        )
    tokens = [
        (passage_id, *token)
        for passage_id, text in texts.items()
        for token in brute_force.tokens(text)
    ]
    assert_rows_equal(
        result_df.select("passage_id", "word", "start_char", "end_char"), tokens
    )
    predicted = defaultdict(list)
    for word in result_df.toArrow().to_pylist():
        predicted[word["passage_id"], word["sentence_num"]].append(word)
    for words in predicted.values():
        assert_single_rooted_tree(
            [word["head_num"] for word in words], [word["relation"] for word in words]
        )

    def extract_annotations(sentences):
        starts = set()
        tags = set()
        arcs = set()
        mentions = []
        for words in sentences:
            starts.add((words[0]["passage_id"], words[0]["start_char"]))
            for word in words:
                span = word["passage_id"], word["start_char"], word["end_char"]
                tags.add((*span, word["upos"]))
                arcs.add(
                    (
                        *span,
                        word["relation"].lower(),
                        words[word["head_num"] - 1]["start_char"],
                    )
                )
                if word["entity_tag"].startswith("B-"):
                    mentions.append([word["entity_tag"], *span])
                elif word["entity_tag"] != "O":
                    mentions[-1][-1] = word["end_char"]
        return starts, tags, arcs, set(map(tuple, mentions))

    scores = list(
        map(f1, extract_annotations(predicted.values()), extract_annotations(gold))
    )
    assert all(
        score > threshold
        for score, threshold in zip(scores, [0.92, 0.88, 0.7, 0.55], strict=True)
    ), scores
    assert "en arcs: precision" in caplog.text


def test_learned_sentence_boundaries_on_mixed_language_posts(spark, data_dir):
    result_df = training.segment_with_learned_model(spark, data_dir)
    rule_based = run_sql(read_sql("tag_mixed_languages"), data_dir)
    span_cols = ["identifier", "word", "start_char", "end_char"]
    assert_rows_equal(
        result_df.select(*span_cols), collect_sorted_rows(rule_based.select(span_cols))
    )

    def extract_boundaries(words):
        after_first_sentence = [word for word in words if word["sentence_num"] > 1]
        return {
            (word["identifier"], word["start_char"])
            for word in after_first_sentence
            if word["word_num"] == 1
        }

    assert (
        f1(
            extract_boundaries(result_df.toArrow().to_pylist()),
            extract_boundaries(rule_based.to_pylist()),
        )
        > 0.9
    )
    assert result_df.filter("lemma IS NULL OR upos IS NULL").isEmpty()


def test_ner_tags_titles_only_as_person_and_few_bare_numbers_as_money(spark, data_dir):
    mentions = Counter(
        collect_sorted_rows(
            training.find_entities_with_learned_model(spark, data_dir).select(
                "type", "text"
            )
        )
    )
    assert {
        entity_type
        for entity_type, text in mentions
        if text in ("Mr", "Mrs", "Dr", "Prof")
    } <= {"PERSON"}
    amounts = [
        text for entity_type, text in mentions.elements() if entity_type == "MONEY"
    ]
    assert amounts and mean(text.isdigit() for text in amounts) < 0.1


def test_posts_are_parsed_into_trees_whose_articles_precede_their_heads(
    spark, data_dir
):
    sentences = defaultdict(list)
    for arc in training.parse_with_learned_model(spark, data_dir).collect():
        sentences[arc.identifier, arc.sentence_num].append(arc)
    # Sentence numbers collide when two texts share an identifier, so skip those sentences.
    unambiguous_sentences = [
        sorted(arcs)
        for arcs in sentences.values()
        if len(arcs) == max(arc.word_num for arc in arcs)
    ]
    for arcs in unambiguous_sentences:
        assert_single_rooted_tree(
            [int(arc.head_num) for arc in arcs], [arc.relation for arc in arcs]
        )
    articles = [
        arc for arcs in unambiguous_sentences for arc in arcs if arc.word_text == "the"
    ]
    assert (
        mean(
            arc.relation == "det" and int(arc.head_num) > arc.word_num
            for arc in articles
        )
        > 0.95
    )


def test_learned_morphology_predicts_function_word_features(spark, data_dir):
    result_df = training.inflect_with_learned_model(spark, data_dir).filter(
        "word IN ('the', 'was')"
    )
    label_counts = Counter(
        collect_sorted_rows(
            result_df.select("word", "features_Definite", "features_Tense")
        )
    )
    assert {labels for labels, _ in label_counts.most_common(2)} == {
        ("the", "Def", None),
        ("was", None, "Past"),
    }


def test_learned_sentiment_labels_every_post(spark, data_dir):
    predicted = collect_sorted_rows(
        training.sentiment_with_learned_model(spark, data_dir)
    )
    posts = collect_sorted_rows(
        inputs.english_posts(spark, data_dir).select("identifier", "text")
    )
    keys = [
        (identifier, hashlib.sha256(text.encode()).hexdigest())
        for identifier, text in posts
    ]
    assert sorted(row[:2] for row in predicted) == sorted(keys)
    assert len({row[1:] for row in predicted}) == len({row[1] for row in predicted})
    labels = {(identifier, label) for identifier, _, label in predicted}
    high_polarity_rows = [
        row
        for row in run_sql(read_sql("sentiment_job"), data_dir).to_pylist()
        if abs(row["score"]) >= 3
    ]
    assert (
        mean((row["identifier"], row["label"]) in labels for row in high_polarity_rows)
        > 0.8
    )
