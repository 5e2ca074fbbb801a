"""Test analytics and annotator comparisons against hand-computed results for one small document."""

import re

import pytest

from tests.awkward import write_table
from tests.helpers import assert_rows_equal, make_dataframe
from wordmill.analytics.networks import extract_sentence_names
from wordmill.analytics.relations import count_entity_roles
from wordmill.analytics.syntax import extract_svo_triples
from wordmill.queries import entities, language, quality
from wordmill.sources.tables import declared_schema

BODY = "Ada Lee never joined Acme Rome was seen by Ada"
# One (lemma, upos, feats, head, deprel) tuple per word.
SENTENCES = [
    [
        ("Ada", "PROPN", "Number=Sing", 4, "nsubj"),
        ("Lee", "PROPN", None, 1, "flat"),
        ("never", "ADV", "Polarity=Neg", 4, "advmod"),
        ("Join", "VERB", "Tense=Past", 0, "root"),
        ("Acme", "PROPN", None, 4, "obj"),
    ],
    [
        ("Rome", "PROPN", None, 3, "nsubj:pass"),
        ("be", "AUX", None, 3, "aux:pass"),
        ("see", "VERB", None, 0, "root"),
        ("by", "ADP", None, 5, "case"),
        ("Ada", "PROPN", None, 3, "obl:agent"),
    ],
]
MENTIONS = [("PERSON", 0, 7), ("ORG", 21, 25), ("GPE", 26, 30), ("PERSON", 43, 46)]
# The second annotator's (upos, head_index, deprel, entity_iob, entity_type). The last token is missing.
TOKENS = [
    ("PROPN", 3, "nsubj", "B", "PERSON"),
    ("NOUN", 3, "flat", "O", None),
    ("ADV", 3, "neg", "O", None),
    ("VERB", 3, "ROOT", "O", None),
    ("PROPN", 3, "dobj", "B", "ORG"),
    ("PROPN", 7, "nsubjpass", "B", "ORG"),
    ("VERB", 7, "aux:pass", "O", None),
    ("VERB", 7, "ROOT", "O", None),
    ("ADP", 9, "case", "O", None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    matches = re.finditer(r"\w+", BODY)
    spans = [
        {"form": match[0], "start_char": match.start(), "end_char": match.end()}
        for match in matches
    ]
    labels = [
        dict(zip(("lemma", "upos", "feats", "head", "deprel"), word, strict=True))
        for word in sum(SENTENCES, [])
    ]
    words = list(map(dict.__or__, spans, labels))
    doc = {
        "doc_id": 1,
        "lang": "en",
        "body": BODY,
        "sentences": [words[:5], words[5:]],
        "entities": MENTIONS,
    }
    fields = ("upos", "head_index", "deprel", "entity_iob", "entity_type")
    tokens = [
        spans[i]
        | dict(zip(fields, token, strict=True))
        | {"doc_id": 1, "token_index": i, "sent_start": i == 5}
        for i, token in enumerate(TOKENS)
    ]
    tmp_dir = tmp_path_factory.mktemp("worked")
    write_table(tmp_dir, "parsed_docs", [doc])
    write_table(tmp_dir, "parsed_tokens", tokens)
    entries = [
        (7, "ADA LEE", "PERSON", 0),
        (7, "Ada", "ORG", 0),
        (8, "ada", "PERSON", 9),
        (2, "Rome", "GPE", 0),
    ]
    write_table(tmp_dir, "gazetteer", [*entries, (1, "Rome", "ORG", 5)])
    return str(tmp_dir)


def test_svo_triples_normalize_passives_and_flag_negation(spark, data_dir):
    assert_rows_equal(
        language.subject_verb_object(spark, data_dir),
        [
            (1, 1, 4, 1, 5, "Ada", "Join", "Acme", False, True),
            (1, 2, 3, 5, 1, "Ada", "see", "Rome", True, False),
        ],
    )


def test_subtree_phrases(spark, data_dir):
    assert_rows_equal(
        language.subtree_phrases(spark, data_dir),
        [
            ("1_1_1", "nsubj", 2, 1, 2, "Ada Lee"),
            ("1_1_5", "obj", 1, 5, 5, "Acme"),
            ("1_2_1", "nsubj:pass", 1, 1, 1, "Rome"),
        ],
    )


def test_combined_word_table(spark, data_dir):
    assert_rows_equal(
        language.combined_word_table(spark, data_dir).filter(
            "startswith(word_id, '1_1')"
        ),
        [
            (
                "1_1_1",
                "Ada",
                "Ada",
                "PROPN",
                "nsubj",
                "1_1_4",
                "VERB",
                "Sing",
                None,
                "B-PERSON",
            ),
            (
                "1_1_2",
                "Lee",
                "Lee",
                "PROPN",
                "flat",
                "1_1_1",
                "PROPN",
                None,
                None,
                "I-PERSON",
            ),
            (
                "1_1_3",
                "never",
                "never",
                "ADV",
                "advmod",
                "1_1_4",
                "VERB",
                None,
                None,
                "O",
            ),
            (
                "1_1_4",
                "joined",
                "Join",
                "VERB",
                "ROOT",
                "1_1_4",
                "VERB",
                None,
                "Past",
                "O",
            ),
            (
                "1_1_5",
                "Acme",
                "Acme",
                "PROPN",
                "obj",
                "1_1_4",
                "VERB",
                None,
                None,
                "B-ORG",
            ),
        ],
    )


def test_entity_roles(spark, data_dir):
    assert_rows_equal(
        entities.entity_roles(spark, data_dir),
        [
            ("ada lee", "nsubj", "join", 1, 1),
            ("acme", "obj", "join", 1, 1),
            ("ada", "obl:agent", "see", 1, 1),
        ],
    )


def test_entity_dependency_paths(spark, data_dir):
    assert_rows_equal(
        entities.entity_dependency_paths(spark, data_dir),
        [
            (1, 1, 1, 5, 4, "Join", 2, "nsubj", "obj"),
            (1, 2, 1, 5, 3, "see", 2, "nsubj:pass", "obl:agent"),
        ],
    )


def test_linking_resolves_short_name_via_full_name_and_prefers_type_over_priority(
    spark, data_dir
):
    assert_rows_equal(
        entities.link_entities(spark, data_dir),
        [
            ("1", 0, "Ada Lee", "PERSON", 1, 7),
            ("1", 21, "Acme", "ORG", 0, None),
            ("1", 26, "Rome", "GPE", 2, 2),
            ("1", 43, "Ada", "PERSON", 2, 7),
        ],
    )


def test_tag_confusion(spark, data_dir):
    matches = [
        ("PROPN", "PROPN", 3),
        ("VERB", "VERB", 2),
        ("ADV", "ADV", 1),
        ("ADP", "ADP", 1),
    ]
    mismatches = [("PROPN", "NOUN", 1), ("AUX", "VERB", 1), ("PROPN", "NONE", 1)]
    assert_rows_equal(
        quality.annotator_tag_confusion(spark, data_dir), matches + mismatches
    )


def test_head_agreement(spark, data_dir):
    assert_rows_equal(
        quality.annotator_head_agreement(spark, data_dir),
        [
            ("en", "ROOT", 2, 2, 2, 1.0),
            *(("en", relation, 1, 1, 1, 1.0) for relation in ("nsubj", "aux:pass")),
            *(
                ("en", relation, 1, 1, 0, 1.0)
                for relation in ("advmod", "obj", "nsubj:pass")
            ),
            *(("en", relation, 1, 0, 0, 0.0) for relation in ("flat", "case")),
        ],
    )


def test_entity_agreement(spark, data_dir):
    assert_rows_equal(
        quality.annotator_entity_agreement(spark, data_dir),
        [
            ("PERSON", 2, 1, 0, 1, 0.0),
            ("ORG", 1, 2, 1, 0, 2 / 3),
            ("GPE", 1, 0, 0, 0, 0.0),
        ],
    )


def test_handles_sentence_with_hundreds_of_subjects_and_objects(spark):
    verb = {"lemma": "meet", "upos": "VERB", "head": 0, "deprel": "root"}
    words = [
        {
            "head": 801,
            "deprel": ["nsubj", "obj"][i % 2],
            "start_char": i,
            "end_char": i + 1,
        }
        for i in range(800)
    ]
    doc = {"doc_id": 1, "body": "ab" * 400, "sentences": [[*words, verb]]}
    docs = make_dataframe(
        spark,
        [doc | {"entities": [("ORG", i, i + 1) for i in range(800)]}],
        declared_schema("parsed_docs"),
    )
    stats = extract_svo_triples(docs).selectExpr(
        "count(*)", "count(DISTINCT actor_num, target_num)", "max(negated)"
    )
    assert_rows_equal(stats, [(160_000, 160_000, False)])
    assert_rows_equal(
        count_entity_roles(docs),
        [("a", "nsubj", "meet", 400, 1), ("b", "obj", "meet", 400, 1)],
    )
    assert_rows_equal(extract_sentence_names(docs), [(1, 1, ["a", "b"])])
