"""Compare sketch estimates with exact counts computed in plain Python."""

from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    documents,
    collect_sorted_rows,
    run_sql,
    override_spark_conf,
)
from wordmill.analytics import sketches
from wordmill.queries import entities, language
from wordmill.queries.sql import read_sql


@pytest.fixture(params=["awkward", "standard"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.001"


def load_texts_with_language(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [
        (row["lang"] or "und", row["text"]) for row in rows if row["text"] is not None
    ]


def abbreviations(data_dir):
    forms_by_lang = defaultdict(set)
    for row in pq.read_table(
        f"{data_dir}/cue_words.parquet", filters=[("kind", "=", "abbreviation")]
    ).to_pylist():
        forms_by_lang[row["lang"]].add(row["form"])
    return forms_by_lang


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_vocabulary_size(spark, data_dir):
    word_counts = defaultdict(Counter)
    for lang, text in load_texts_with_language(data_dir):
        forms = [token.word.lower() for token in brute_force.tokens(text)]
        word_counts[lang, False].update(forms)
        word_counts["all", True].update(forms)
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(language.approx_vocabulary_size(spark, data_dir))
    }
    assert estimated == {
        key: (counts.total(), approx_count(len(counts)))
        for key, counts in word_counts.items()
        if counts
    }


def test_sentence_lengths(spark, data_dir):
    lengths_by_lang = defaultdict(list)
    abbreviations_by_lang = abbreviations(data_dir)
    for lang, text in load_texts_with_language(data_dir):
        lengths_by_lang[lang] += map(
            len, brute_force.sentences(text, abbreviations_by_lang[lang])
        )
    expected = [
        (lang, pct, len(lengths), sorted(lengths)[(pct * len(lengths) - 1) // 100])
        for lang, lengths in lengths_by_lang.items()
        for pct in (25, 50, 75, 90, 99)
    ]
    assert_rows_equal(language.approx_sentence_lengths(spark, data_dir), expected)


def assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    required_phrases = {
        phrase for phrase, count in exact_counts.items() if count >= 0.0002 * total
    }
    assert required_phrases and required_phrases <= {row[0] for row in estimates}
    for phrase, estimate, n_total in estimates:
        assert n_total == total
        assert (
            exact_counts[phrase]
            >= 0.0001 * total
            >= abs(estimate - exact_counts[phrase])
        )


def test_frequent_trigrams(spark, data_dir):
    exact_counts = Counter()
    en_abbreviations = abbreviations(data_dir)["en"]
    for _, text in collect_sorted_rows(run_sql(read_sql("clean_documents"), data_dir)):
        for sentence in brute_force.sentences(text, en_abbreviations):
            words = [token.word for token in sentence]
            trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
            exact_counts.update(
                " ".join(trigram).lower()
                for trigram in trigrams
                if all(word[0].isalpha() for word in trigram)
            )
    assert_frequency_estimates(
        collect_sorted_rows(language.approx_frequent_phrases(spark, data_dir)),
        exact_counts,
    )


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_200_000
    phrases = spark.range(0, total, 1, 3).selectExpr(
        "string(if(id % 4 = 0, -floor(sqrt(id)), id)) AS phrase"
    )
    exact_counts = Counter(
        str(-int(number**0.5) if number % 4 == 0 else number) for number in range(total)
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_frequency_estimates(
            collect_sorted_rows(sketches.find_frequent_phrases(phrases)), exact_counts
        )


def test_distinct_entities_in_rolling_windows(spark, data_dir):
    sql = f"SELECT type, posted_day, entity FROM ({read_sql('nested_mentions')}) WHERE posted_day IS NOT NULL"
    daily_mentions = defaultdict(list)
    for entity_type, day, entity in collect_sorted_rows(run_sql(sql, data_dir)):
        daily_mentions[entity_type, day].append(entity)
    windows = {
        (entity_type, day): [
            entity
            for lag in range(28)
            for entity in daily_mentions.get((entity_type, day - timedelta(lag)), [])
        ]
        for entity_type, day in daily_mentions
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            entities.approx_distinct_entities(spark, data_dir)
        )
    }
    assert estimated == {
        key: (len(mentions), approx_count(len(set(mentions))))
        for key, mentions in windows.items()
    }


def test_sketches_handle_blank_documents(spark, resources):
    blank_docs = documents(spark, "", " ")
    assert_rows_equal(
        sketches.estimate_vocabulary_sizes(blank_docs), [("all", True, 0, 0)]
    )
    assert_rows_equal(
        sketches.find_frequent_phrases(
            sketches.extract_trigrams(blank_docs, resources)
        ),
        [],
    )
