"""Tests for building a language pack from a few handwritten rows and discovering it at run time."""

import pytest

from tests.awkward import write_table
from tests.helpers import assert_rows_equal, collect_sorted_rows, override_spark_conf
from wordmill.cli import main
from wordmill.queries.jobs import run_with_language_pack
from wordmill.queries.training import build_language_pack
from wordmill.sources.resources import LANGUAGE_PACK_SETTING, Resources


def word(form, upos, entity_tag="O", feats=None, space_after=True):
    return form, space_after, None, upos, None, feats, 0, "root", entity_tag


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    def make_mention(entity_type):
        return [
            word("Ada", "PROPN", f"B-{entity_type}"),
            word("Lee", "PROPN", f"I-{entity_type}"),
        ]

    sentences = [
        [
            word("Dr.", "NOUN", feats="Number=Sing"),
            *make_mention("PERSON"),
            word("NOT", "PART", feats="Polarity=Neg"),
        ],
        [*make_mention("PERSON"), word("Rome", "PROPN", "I-GPE"), *make_mention("ORG")],
        [word("Big", "ADJ", "B-ORG"), word("Ada", "PROPN", "I-ORG"), word("e.g.", "X")],
        [
            word("Ada", "PROPN", "B-ORG", space_after=False),
            word("Lee", "PROPN", "I-ORG"),
        ],
        [word(f"{letter}s", "VERB") for letter in "abcde"],
    ]
    treebank = [(n, n, "en", "train", words) for n, words in enumerate(sentences)]
    ratings = (
        [("Fine fine so", "positive")] * 7
        + [("fine", "neutral")] * 3
        + [("so", "neutral")] * 4
    )
    ratings += [("dire rare", "negative")] * 9 + [
        ("dire", "negative"),
        ("rare fine", None),
        (None, "neutral"),
    ]
    tables_dir = tmp_path_factory.mktemp("labels")
    write_table(
        tables_dir,
        "treebank",
        [*treebank, (9, 9, "en", "test", [word("Unseen", "PROPN", "B-ORG")])],
    )
    write_table(
        tables_dir,
        "rated_posts",
        [(n, "en", "train", *rating) for n, rating in enumerate(ratings)],
    )
    write_table(
        tables_dir,
        "posts",
        [
            {"post_id": 1, "message": "Dr. Ada Lee runs"},
            {"post_id": 2, "message": "not dire"},
        ],
    )
    return str(tables_dir)


def test_resources_are_derived_from_training_rows(spark, data_dir):
    entries = collect_sorted_rows(build_language_pack(spark, data_dir))
    assert [entry for entry in entries if entry[0] != "lexicon"] == [
        ("abbreviation", "en", "dr", None),
        ("name", "all", "Ada Lee", "PERSON"),
        ("name", "all", "AdaLee", "ORG"),
        ("negator", "en", "not", None),
        ("polarity", "en", "dire", "-1"),
        ("polarity", "en", "fine", "1"),
        ("suffix", "en", "s", "VERB"),
    ]
    assert ("lexicon", "en", "big", "ADJ") in entries and "unseen" not in {
        entry[2] for entry in entries
    }


def test_run_with_language_pack_requires_only_the_language(spark, data_dir):
    assert_rows_equal(
        run_with_language_pack(spark, data_dir),
        [
            ("ner", "PERSON", 1, 1),
            ("pos", "NOUN", 2, 2),
            ("pos", "PART", 1, 1),
            ("pos", "PROPN", 2, 1),
            ("pos", "PUNCT", 1, 1),
            ("pos", "VERB", 1, 1),
            ("depparse", "after", 5, 2),
            ("depparse", "self", 2, 2),
            ("morphology", "none", 7, 2),
            ("sentiment", "neutral", 1, 1),
            ("sentiment", "positive", 1, 1),
        ],
    )


def test_cli_installs_pack_at_configured_path(spark, data_dir, tmp_path):
    with override_spark_conf(spark, {LANGUAGE_PACK_SETTING: tmp_path / "pack"}):
        main(["pack", data_dir])
        assert Resources.installed(spark).table("polarity").count() == 2
