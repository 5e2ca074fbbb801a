"""Test the rule-based annotators against hand-computed examples and check their query plans."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from tests.helpers import assert_rows_equal, documents, make_dataframe
from wordmill import Resources, schemas
from wordmill.operators.documents import clean_documents, select_documents
from wordmill.operators.results import conform_to_schema, union_results
from wordmill.plans.backends import RulesBackend
from wordmill.sources.tables import MissingColumnError, declared_schema

# HotSpot does not JIT-compile larger methods; interpreting them makes a stage several times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def rules(resources):
    return RulesBackend(resources)


def test_tagging_rules_apply_in_priority_order(spark, rules):
    result_df = rules.annotate(
        documents(spark, "Dogs said plan, Dogs running 5 € xyz"), "pos"
    )
    assert_rows_equal(
        result_df.select("word_id", "lemma", "upos", "xpos"),
        [
            ("d1_1_1", "dog", "NOUN", "NNS"),
            ("d1_1_2", "say", "VERB", "VBD"),
            ("d1_1_3", "plan", "NOUN", "NN"),
            ("d1_1_4", ",", "PUNCT", None),
            ("d1_1_5", "Dogs", "PROPN", None),
            ("d1_1_6", "run", "VERB", "VBG"),
            ("d1_1_7", "5", "NUM", None),
            ("d1_1_8", "€", "SYM", None),
            ("d1_1_9", "xyz", "NOUN", None),
        ],
    )


def test_empty_suffix_acts_as_default_rule(spark, awkward_dir):
    rule_rows = [
        ("en", "", 3, "!", "X", None, None),
        ("en", "ed", 3, "", "VERB", None, None),
    ]
    resources = Resources(
        spark,
        awkward_dir,
        suffix_rules=make_dataframe(spark, rule_rows, declared_schema("suffix_rules")),
    )
    result_df = RulesBackend(resources).annotate(
        documents(spark, "xy xyz barked"), "pos"
    )
    assert_rows_equal(
        result_df.select("lemma", "upos"),
        [("xy", "NOUN"), ("xyz!", "X"), ("bark", "VERB")],
    )


def test_depparse_includes_head_columns_and_root_is_its_own_head(spark, rules):
    assert_rows_equal(
        rules.annotate(documents(spark, "The dogs barked."), "depparse"),
        [
            (
                "d1",
                1,
                1,
                "d1_1_1",
                "The",
                "the",
                0,
                3,
                "det",
                "2",
                "d1_1_2",
                "dogs",
                "dog",
                4,
                8,
            ),
            (
                "d1",
                1,
                2,
                "d1_1_2",
                "dogs",
                "dog",
                4,
                8,
                "nsubj",
                "3",
                "d1_1_3",
                "barked",
                "bark",
                9,
                15,
            ),
            (
                "d1",
                1,
                3,
                "d1_1_3",
                "barked",
                "bark",
                9,
                15,
                "ROOT",
                "3",
                "d1_1_3",
                "barked",
                "bark",
                9,
                15,
            ),
            (
                "d1",
                1,
                4,
                "d1_1_4",
                ".",
                ".",
                15,
                16,
                "punct",
                "3",
                "d1_1_3",
                "barked",
                "bark",
                9,
                15,
            ),
        ],
    )


def test_ner_selects_leftmost_longest_match(spark, rules):
    result_df = rules.annotate(
        documents(
            spark, "Ada Lovelace left New York City in 1844 with $5%.", "The dogs."
        ),
        "ner",
    )
    assert_rows_equal(
        result_df,
        [
            ("d1", "Ada Lovelace", "PERSON", 0, 12),
            ("d1", "New York", "GPE", 18, 26),
            ("d1", "1844", "DATE", 35, 39),
            ("d1", "$5", "MONEY", 45, 47),
        ],
    )


def test_ner_requires_only_gazetteer(spark):
    gazetteer = make_dataframe(
        spark, [(1, "Ada", "PERSON", 0)], declared_schema("gazetteer")
    )
    result_df = RulesBackend(Resources(spark, gazetteer=gazetteer)).annotate(
        documents(spark, "Dr. Ada"), "ner"
    )
    assert_rows_equal(result_df, [("d1", "Ada", "PERSON", 4, 7)])


def test_parses_500k_lines_without_changing_session_conf(spark, rules):
    original_conf = spark.conf.getAll
    arcs = rules.annotate(documents(spark, "a\n" * 500_000), "depparse")
    is_expected_root = "relation = 'ROOT' AND word_start_char = 2 * (sentence_num - 1)"
    assert arcs.selectExpr(
        f"count_if({is_expected_root})", "max(sentence_num)"
    ).first() == (500_000, 500_000)
    assert spark.conf.getAll == original_conf


def test_long_overlap_chain_keeps_every_other_mention(spark, rules):
    result_df = rules.annotate(documents(spark, "A " * 20_001), "ner")
    assert_rows_equal(
        result_df.select("start_char"), [(start,) for start in range(0, 40_000, 4)]
    )


def test_sentiment_with_negation(spark, rules):
    texts = (
        "A good day.",
        "Not a good day.",
        "Good start, bad end.",
        "",
        "Not now. Good.",
        "Not a b c good",
    )
    assert_rows_equal(
        rules.annotate(documents(spark, *texts), "sentiment"),
        [
            ("d1", 1, 0, 2, "positive"),
            ("d2", 0, 1, -2, "negative"),
            ("d3", 1, 1, -1, "negative"),
            ("d4", 0, 0, 0, "neutral"),
            ("d5", 1, 0, 2, "positive"),
            ("d6", 1, 0, 2, "positive"),
        ],
    )


def test_union_results_matches_columns_by_name_and_keeps_duplicates(spark):
    entities_df = make_dataframe(
        spark, [("7", "Ada", "PERSON", 0, 3)], schemas.ENTITIES
    )
    mismatched_df = entities_df.selectExpr(
        "int(end_char)", "type", "int(identifier)", "start_char", "text", "1 AS extra"
    )
    union_df = union_results(schemas.ENTITIES, mismatched_df, entities_df)
    assert union_df.dtypes == entities_df.dtypes
    assert_rows_equal(union_df, [("7", "Ada", "PERSON", 0, 3)] * 2)


def test_conform_to_schema_rejects_missing_columns_and_null_identifiers(spark):
    null_id_df = make_dataframe(
        spark, [(None, "Ada", "PERSON", 0, 3)], schemas.ENTITIES
    )
    with pytest.raises(MissingColumnError, match="type"):
        conform_to_schema(null_id_df.drop("type"), schemas.ENTITIES)
    with pytest.raises(PySparkException, match="no identifier"):
        conform_to_schema(null_id_df, schemas.ENTITIES).collect()


@pytest.mark.parametrize("task", schemas.TASKS)
def test_large_corpus_is_shuffled_once_without_python_udfs(spark, rules, task, capsys):
    source = spark.range(10**9).select("id", col("id").cast("string").alias("body"))
    rules.annotate(
        clean_documents(select_documents(source, "id", "body")), task
    ).explain()
    plan = capsys.readouterr().out
    corpus_branch = plan[: plan.index("Range (")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", corpus_branch) == ["doc_key"]
    assert "partial_first" in corpus_branch
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("task", schemas.TASKS)
def test_generated_methods_fit_jit_size_limit(spark, rules, task, capsys):
    result_df = rules.annotate(documents(spark, "Ada said a good plan."), task)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) <= MAX_JIT_METHOD_BYTES


def test_sentiment_reuses_tokenization_from_word_level_tasks(spark, rules, capsys):
    docs = documents(
        spark,
        "Good, not good. Not. Good",
        "not a b c good, bad",
        "plain words",
        "",
        " ",
    )
    docs = docs.withColumn("identifier", expr("if(doc_key = 2, 'd1', identifier)"))
    scores = rules.annotate_all(docs, ["pos", "morphology", "sentiment"])["sentiment"]
    scores.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    expected = rules.annotate(docs, "sentiment").collect()
    assert (
        len(expected) == 5
        and any(row.n_positive for row in expected)
        and any(row.n_negative for row in expected)
    )
    assert_rows_equal(scores, expected)
