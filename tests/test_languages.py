"""Tests for language detection, using small synthetic languages."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

from pyspark.sql.functions import col

from tests import held_out
from tests.awkward import write_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    documents,
    make_dataframe,
)
from wordmill.learning.languages import LanguageDetector
from wordmill.queries.training import tag_with_detected_language
from wordmill.sources.tables import declared_schema

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "é"],
    "bb": ["ka", "schu", "ß", "ei"],
    "cc": ["λο", "𝒳", "mi"],
}


def generate_words(rng: random.Random, lang: str, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def reference_detect_language(
    training_words: dict[str, list[str]], words: list[str], min_fit: float
) -> str:
    def char_ngrams(word: str) -> list[tuple[list[str], str]]:
        padded = f"   {word} "
        return [
            ([padded[i - n : i] for n in range(4)], padded[i])
            for i in range(3, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for lang, forms in training_words.items():
        for contexts, char in (ngram for form in forms for ngram in char_ngrams(form)):
            for context in contexts:
                ngram_counts[lang, context][char] += 1

    def char_prob(lang: str, contexts: list[str], char: str) -> float:
        if not contexts:
            return 2**-16
        counts = ngram_counts[lang, contexts[-1]]
        backoff_prob = char_prob(lang, contexts[:-1], char)
        return (
            (counts[char] + len(counts) * backoff_prob) / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    probs = {
        word: {
            lang: math.prod(char_prob(lang, *ngram) for ngram in char_ngrams(word))
            for lang in training_words
        }
        for word in words
    }
    best_lang = max(
        training_words,
        key=lambda lang: math.prod(
            probs[w][lang] + 0.05 * mean(probs[w].values()) for w in words
        ),
    )
    return (
        best_lang
        if mean(probs[word][best_lang] ** (1 / (len(word) + 1)) for word in words)
        >= min_fit
        else "und"
    )


def test_detection_matches_reference_interpolated_ngram_model(spark, tmp_path):
    rng = random.Random(0)
    training_words = {lang: generate_words(rng, lang, 40) for lang in SYLLABLES}
    sentences = [
        {"lang": lang, "words": [{"form": form} for form in forms]}
        for lang, forms in training_words.items()
    ]
    detector = LanguageDetector.train(
        make_dataframe(spark, sentences, declared_schema("treebank"))
    ).saved(spark, str(tmp_path))

    texts = [
        [
            word
            for lang in rng.choices(list(SYLLABLES), k=3)
            for word in generate_words(rng, lang, 1)
        ]
        for _ in range(99)
    ]
    expected = [
        (" ".join(words), reference_detect_language(training_words, words, 0.3))
        for words in texts
    ]
    assert {lang for _, lang in expected} == {*SYLLABLES, "und"}
    labelled_df = replace(detector, min_fit=0.3).label(
        documents(spark, *(text for text, _ in expected))
    )
    assert_rows_equal(labelled_df.select("text", "lang"), expected)

    edge_cases = {
        None: "und",
        "": "und",
        "12 … 😀": "und",
        "係偳 жзг": "und",
        "https://ka.test/lo #mi": "und",
        "SCHUEI": "bb",
    }
    edge_cases["kalo " * 1000 + "schuei " * 150_000] = "bb"
    lenient_lang_col = replace(detector, min_fit=0.0).language_of(col("text"))
    assert_rows_equal(
        documents(spark, *edge_cases).select("text", lenient_lang_col),
        edge_cases.items(),
    )


def test_language_is_undetermined_without_training_data(spark, tmp_path):
    detector = LanguageDetector.train(
        make_dataframe(spark, [], declared_schema("treebank"))
    ).saved(spark, str(tmp_path))
    assert_rows_equal(
        detector.label(documents(spark, "The end")).select("lang"), [("und",)]
    )


def test_posts_are_tagged_with_resources_for_detected_language(
    spark, data_root, tmp_path, caplog
):
    data_dir = f"{data_root}/sf0.01"
    with caplog.at_level("INFO", "wordmill"):
        result_df = tag_with_detected_language(spark, data_dir)
    assert "posts_detected_part_of_speech" in caplog.text
    assert "LanguageDetector on the test fold: {'de': " in caplog.text
    assert all(field.metadata["comment"] for field in result_df.schema)
    rows = result_df.select("text_sha256", "lang").distinct().toArrow().to_pylist()
    scores = held_out.language_scores(rows, data_dir)
    assert (
        scores.keys() == {"de", "en", "es", "fr"} and min(scores.values()) > 0.98
    ), scores

    lang_by_hash = {row["text_sha256"]: row["lang"] for row in rows}
    posts = [
        {
            "post_id": int(identifier),
            "message": text,
            "lang": lang_by_hash.get(hashlib.sha256(text.encode()).hexdigest()),
        }
        for identifier, text in held_out.load_post_languages(data_dir)
    ]
    write_table(tmp_path, "posts", posts)
    for name in ("lexicon", "suffix_rules", "cue_words"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    assert_matches_sql(
        result_df.drop("text_sha256"), "tag_mixed_languages", str(tmp_path)
    )
