"""Test that suffix rule lookup stops at the longest applicable suffix."""

from tests.helpers import assert_rows_equal, make_dataframe
from wordmill import Resources
from wordmill.operators.tagging import _with_suffix_rules, tag_words
from wordmill.sources.tables import declared_schema


def test_lookup_skips_shorter_suffixes_once_a_rule_matches(spark):
    rule_specs = [
        ("ation", 6, "NOUN"),
        ("tion", 5, "X"),
        ("ion", 4, "ADJ"),
        ("on", 9, "ADV"),
        ("n", 2, "VERB"),
    ]
    rules = [
        ("en", suffix, min_length, "-", upos, None, None)
        for suffix, min_length, upos in rule_specs
    ]
    resources = Resources(
        spark,
        lexicon=make_dataframe(spark, [], declared_schema("lexicon")),
        suffix_rules=make_dataframe(spark, rules, declared_schema("suffix_rules")),
    )
    expected = [
        *(
            ("nation", "n-", "NOUN"),
            ("motion", "mo-", "X"),
            ("tion", "t-", "ADJ"),
            ("onion", "on-", "ADJ"),
        ),
        *(
            ("upon", "upo-", "VERB"),
            ("n", "n", "NOUN"),
            ("éon", "éo-", "VERB"),
            ("Zion", "Zion", "PROPN"),
        ),
    ]
    rows = [(1, "en", word, False) for word, *_ in expected]
    words = make_dataframe(
        spark, rows, "doc_key long, lang string, word string, opens_sentence boolean"
    )
    assert_rows_equal(
        tag_words(words, resources).select("word", "lemma", "upos"), expected
    )

    input_df = words.filter("word IN ('nation', 'onion', 'upon')").selectExpr(
        "*", "word AS form", "NULL AS analysis"
    )
    joined_df, rule_columns = _with_suffix_rules(input_df, resources)
    match_counts = joined_df.selectExpr(
        "word", " + ".join(f"int({name} IS NOT NULL)" for name in rule_columns)
    )
    assert_rows_equal(match_counts, [("nation", 1), ("onion", 1), ("upon", 2)])
