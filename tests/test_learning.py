"""Tests for the learned models, evaluated on held-out data in plain Python."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, udf

from tests.awkward import write_table
from tests.helpers import (
    assert_rows_equal,
    documents,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from wordmill.learning.learners import BackoffTable, Classifier
from wordmill.learning.spans import explode_passage_words
from wordmill.plans.backends import RulesBackend
from wordmill.plans.learned import LearnedBackend, train_models
from wordmill.queries import inputs, training
from wordmill.runtime.joins import BROADCAST_LIMIT_SETTING
from wordmill.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def treebank(data_dir, fold):
    return pq.read_table(
        f"{data_dir}/treebank.parquet", filters=[("fold", "=", fold)]
    ).to_pylist()


def align_with_gold(predictions_df, data_dir):
    """Return each held-out sentence as a list of words with both gold and predicted labels."""
    predicted = {
        (row["sentence_id"], row["word_num"]): row
        for row in predictions_df.toArrow().to_pylist()
    }
    sentences = [
        [
            word | predicted[sentence["sentence_id"], num]
            for num, word in enumerate(sentence["words"], 1)
        ]
        for sentence in treebank(data_dir, "test")
    ]
    assert predictions_df.count() == sum(map(len, sentences))
    assert share(sentences, lambda word: word["word"] == word["form"]) == 1
    return sentences


def share(sentences, predicate):
    return mean(predicate(word) for words in sentences for word in words)


def f1(found, wanted):
    return 2 * len(found & wanted) / (len(found) + len(wanted))


def assert_single_rooted_tree(heads, relations):
    (root,) = [num for num, head in enumerate(heads, 1) if head == num]
    assert [
        num for num, relation in enumerate(relations, 1) if relation.upper() == "ROOT"
    ] == [root]
    ancestors = set(heads)
    for _ in heads:
        ancestors = {heads[head - 1] for head in ancestors}
    assert min(heads) >= 1 and ancestors == {root}


def test_tagger(spark, data_dir):
    sentences = align_with_gold(training.learn_pos_tagger(spark, data_dir), data_dir)
    assert share(sentences, lambda word: word["predicted_upos"] == word["upos"]) > 0.94


def test_lemmatizer(spark, data_dir):
    sentences = align_with_gold(training.learn_lemmatizer(spark, data_dir), data_dir)
    assert share(sentences, lambda word: bool(word["predicted_lemma"])) == 1
    labelled = [
        [word for word in words if word["lemma"] is not None] for words in sentences
    ]
    assert (
        share(
            labelled,
            lambda word: word["predicted_lemma"].lower() == word["lemma"].lower(),
        )
        > 0.98
    )


def test_morphology_tagger(spark, data_dir):
    def parse_feats(feats):
        return set(feats.split("|")) if feats is not None else set()

    sentences = align_with_gold(training.learn_morphology(spark, data_dir), data_dir)
    assert (
        share(
            sentences,
            lambda word: parse_feats(word["predicted_feats"])
            == parse_feats(word["feats"]),
        )
        > 0.93
    )


def test_parser(spark, data_dir):
    sentences = align_with_gold(
        training.learn_dependency_parser(spark, data_dir), data_dir
    )
    for words in sentences:
        assert_single_rooted_tree(
            [word["predicted_head"] for word in words],
            [word["predicted_relation"] for word in words],
        )

    def is_correct(word):
        gold = (
            (word["head"], word["deprel"])
            if word["head"]
            else (word["word_num"], "ROOT")
        )
        return (word["predicted_head"], word["predicted_relation"]) == gold

    assert share(sentences, is_correct) > 0.88


def test_entity_recognizer(spark, data_dir):
    sentences = align_with_gold(
        training.learn_entity_recognizer(spark, data_dir), data_dir
    )

    def extract_mentions(column):
        mentions = []
        for words in sentences:
            for word, previous in zip(words, [{column: "O"}, *words], strict=False):
                if word[column].startswith("B-"):
                    mentions.append(
                        [word["sentence_id"], word[column], word["word_num"]]
                    )
                elif word[column] != "O":
                    assert (
                        column == "entity_tag"
                        or word[column][1:] == previous[column][1:]
                    )
                    mentions[-1].append(word["word_num"])
        return set(map(tuple, mentions))

    assert f1(extract_mentions("predicted_tag"), extract_mentions("entity_tag")) > 0.6


def test_sentence_splitter(spark, data_dir):
    passages = defaultdict(list)
    for sentence in sorted(
        treebank(data_dir, "test"), key=lambda sentence: sentence["sentence_id"]
    ):
        passages[sentence["passage_id"]] += [
            (word["form"], i == 0) for i, word in enumerate(sentence["words"])
        ]
    gold = [
        (passage, num, *word)
        for passage, words in passages.items()
        for num, word in enumerate(words, 1)
    ]
    predicted = collect_sorted_rows(training.learn_sentence_splitter(spark, data_dir))
    assert sorted(row[:3] for row in predicted) == sorted(row[:3] for row in gold)
    assert all(is_start for _, num, _, is_start in predicted if num == 1)
    assert (
        f1(
            *(
                {row for row in rows if row[3] and row[1] > 1}
                for rows in (predicted, gold)
            )
        )
        > 0.93
    )


def test_passage_word_numbering_is_independent_of_block_size(spark, awkward_dir):
    sentences_df = read_table(spark, awkward_dir, "treebank")
    assert_rows_equal(
        explode_passage_words(sentences_df, block=10),
        collect_sorted_rows(explode_passage_words(sentences_df)),
    )


def test_sentiment_classifier(spark, data_dir):
    rated_posts = pq.read_table(
        f"{data_dir}/rated_posts.parquet", filters=[("fold", "=", "test")]
    ).to_pylist()
    gold = {
        row["rating_id"]: row["sentiment"]
        for row in rated_posts
        if row["message"] is not None
    }
    predicted = collect_sorted_rows(training.learn_sentiment(spark, data_dir))
    assert sorted(rating_id for rating_id, _ in predicted) == sorted(gold)
    assert {label for _, label in predicted} == {"positive", "negative", "neutral"}
    assert (
        mean(
            label == gold[rating_id]
            for rating_id, label in predicted
            if gold[rating_id]
        )
        > 0.65
    )


def test_duplicate_messages_get_same_sentiment_regardless_of_rating(spark, awkward_dir):
    rated_posts = pq.read_table(
        f"{awkward_dir}/rated_posts.parquet", filters=[("fold", "=", "test")]
    ).to_pylist()
    texts = {
        row["rating_id"]: (row["lang"], row["message"])
        for row in rated_posts
        if row["message"] is not None
    }
    predicted = dict(collect_sorted_rows(training.learn_sentiment(spark, awkward_dir)))
    assert predicted.keys() == texts.keys()
    assert set(predicted.values()) <= {"positive", "negative", "neutral"}
    assert len(
        {(text, predicted[rating_id]) for rating_id, text in texts.items()}
    ) == len(set(texts.values()))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (training.learn_pos_tagger, [("INTJ",), ("INTJ",)]),
        (training.learn_lemmatizer, [("οδος",), ("😀",)]),
        (training.learn_morphology, [(None,), (None,)]),
        (training.learn_entity_recognizer, [("O",), ("O",)]),
        (training.learn_dependency_parser, [(1, "ROOT"), (1, "discourse")]),
    ],
)
def test_one_training_sentence_and_an_unseen_language(spark, tmp_path, query, expected):
    def make_sentence(sentence_id, lang, fold, forms):
        arcs = zip(forms, [0, 1], ["root", "discourse"], strict=True)
        return (
            sentence_id,
            sentence_id,
            lang,
            fold,
            [(form, True, None, "INTJ", None, None, *arc, "O") for form, *arc in arcs],
        )

    sentences = [
        make_sentence(1, "en", "train", ["Oh", "no"]),
        make_sentence(2, "el", "test", ["ΟΔΟΣ", "😀"]),
    ]
    write_table(tmp_path, "treebank", sentences)
    assert [
        row[3:] for row in collect_sorted_rows(query(spark, str(tmp_path)))
    ] == expected


@pytest.mark.parametrize(
    ("query", "other_labels"),
    [
        (training.learn_pos_tagger, {"upos": "INTJ", "lemma": "x"}),
        (training.learn_lemmatizer, {"lemma": "x"}),
        (training.learn_morphology, {"feats": "Case=Voc"}),
        (training.learn_dependency_parser, {"head": 0, "deprel": "root"}),
        (training.learn_entity_recognizer, {"entity_tag": "B-ORG"}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, other_labels
):
    relabelled = [
        sentence | {"words": [word | other_labels for word in sentence["words"]]}
        for sentence in treebank(awkward_dir, "test")
    ]
    write_table(tmp_path, "treebank", treebank(awkward_dir, "train") + relabelled)
    assert_rows_equal(
        query(spark, str(tmp_path)), collect_sorted_rows(query(spark, awkward_dir))
    )


def test_held_out_sentence_boundaries_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    merged = {}
    for sentence in sorted(
        treebank(awkward_dir, "test"), key=lambda sentence: sentence["sentence_id"]
    ):
        merged.setdefault(sentence["passage_id"], sentence | {"words": []})[
            "words"
        ] += sentence["words"]
    write_table(
        tmp_path, "treebank", [*treebank(awkward_dir, "train"), *merged.values()]
    )
    query = training.learn_sentence_splitter
    assert_rows_equal(
        query(spark, str(tmp_path)), collect_sorted_rows(query(spark, awkward_dir))
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    for name in ("rated_posts", "polarity", "cue_words"):
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        relabelled = [
            row | {"sentiment": "negative"} if row.get("fold") == "test" else row
            for row in rows
        ]
        write_table(tmp_path, name, relabelled)
    assert_rows_equal(
        training.learn_sentiment(spark, str(tmp_path)),
        collect_sorted_rows(training.learn_sentiment(spark, awkward_dir)),
    )


def test_classifier_uses_features_seen_only_once(spark):
    examples_df = make_dataframe(
        spark,
        [([f"word {n}"], "ab"[n % 2]) for n in range(40)],
        "features array<string>, label string",
    )
    assert (
        Classifier.train(examples_df)
        .predict(examples_df, "guess")
        .filter("guess != label")
        .isEmpty()
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_backoff_uses_first_matching_template_with_or_without_broadcast(
    spark, broadcast_limit
):
    table = BackoffTable(
        make_dataframe(
            spark, [("0\twas", "AUX"), ("1\ts", "NOUN")], "feature string, label string"
        )
    )
    words_df = make_dataframe(
        spark, enumerate(["was", "was", "dogs", "x"]), "doc_key bigint, word string"
    )
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        tagged_df = table.predict(words_df, ["word", "right(word, 1)"], "upos")
    assert_rows_equal(
        tagged_df,
        [(0, "was", "AUX"), (1, "was", "AUX"), (2, "dogs", "NOUN"), (3, "x", None)],
    )


class TestLearnedBackendOnAwkwardText:
    @pytest.fixture(scope="class")
    @staticmethod
    def backend(spark, data_root, resources, tmp_path_factory):
        model_dir = str(tmp_path_factory.mktemp("models"))
        train_models(
            read_table(spark, f"{data_root}/sf0.001", "treebank"),
            ["ner", "depparse", "morphology"],
            model_dir,
        )
        return LearnedBackend(spark, model_dir, resources)

    @pytest.fixture
    def corpus(self, spark, awkward_dir):
        return documents(
            spark,
            *(row.text for row in inputs.english_posts(spark, awkward_dir).collect()),
        )

    def test_every_sentence_is_a_single_rooted_tree(self, backend, corpus):
        sentences = defaultdict(list)
        for arc in backend.annotate(corpus, "depparse").collect():
            sentences[arc.identifier, arc.sentence_num].append(arc)
        assert len(sentences) > 100
        for arcs in map(sorted, sentences.values()):
            assert_single_rooted_tree(
                [int(arc.head_num) for arc in arcs], [arc.relation for arc in arcs]
            )
            assert all(
                arc.head_text == arcs[int(arc.head_num) - 1].word_text for arc in arcs
            )

    def test_mention_offsets_match_source_text(self, backend, corpus):
        texts = dict(collect_sorted_rows(corpus.select("identifier", "text")))
        mentions = collect_sorted_rows(backend.annotate(corpus, "ner"))
        assert mentions and all(
            texts[identifier][start:end] == text
            for identifier, text, _, start, end in mentions
        )

    def test_morphology_returns_one_row_per_word(self, backend, corpus, resources):
        rows = (
            backend.annotate(corpus, "morphology")
            .select("word_id", "word", "features_Definite")
            .collect()
        )
        rule_based_df = RulesBackend(resources).annotate(corpus, "pos")
        assert_rows_equal(
            rule_based_df.select("word_id", "word"), [row[:2] for row in rows]
        )
        assert (
            Counter(
                row.features_Definite for row in rows if row.word == "the"
            ).most_common(1)[0][0]
            == "Def"
        )


def test_tag_corrections_match_brute_force_rule_search(spark, awkward_dir):
    tagged_df = inputs.rule_tagged_treebank(spark, awkward_dir).filter("fold = 'train'")
    words_by_lang = defaultdict(list)
    for word in tagged_df.orderBy("sentence_id", "word_num").collect():
        words_by_lang[word.lang].append(word)
    expected = []
    for lang, words in words_by_lang.items():
        tags, gold = [word.upos for word in words], [word.gold_upos for word in words]
        for rule_num in range(1, 11):
            contexts = [
                (tags[i], tags[i - 1] if word.word_num > 1 else "START")
                for i, word in enumerate(words)
            ]
            tags_by_rule = {
                (old, new, previous): [
                    new if context == (old, previous) else context[0]
                    for context in contexts
                ]
                for old, previous in set(contexts)
                for new in set(gold) - {old}
            }
            n_errors, rule = min(
                (sum(map(str.__ne__, new_tags, gold)), rule)
                for rule, new_tags in tags_by_rule.items()
            )
            gain = sum(map(str.__ne__, tags, gold)) - n_errors
            if gain <= 0:
                break
            expected.append((lang, rule_num, *rule, gain, n_errors))
            tags = tags_by_rule[rule]
    assert len(expected) > 10
    assert_rows_equal(training.learn_tag_corrections(spark, awkward_dir), expected)


def test_classifier_training_computes_features_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("array<string>")
    def extract_features(row_id):
        call_count.add(1)
        return [str(row_id % 2)]

    examples_df = spark.range(20).select(
        extract_features("id").alias("features"), expr("string(id % 2) AS label")
    )
    classifier = Classifier.train(examples_df, iterations=3, n_features=64)
    assert call_count.value == 20
    assert classifier.predict(examples_df, "guess").filter("guess != label").isEmpty()
