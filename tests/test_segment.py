import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward, brute_force
from tests.helpers import assert_rows_equal, documents
from wordmill.operators.segment import (
    BLOCK_CHUNKS_SETTING,
    expand_contractions,
    segment_words,
    split_sentences,
    split_sentence_chunks,
    tokenize,
)
from wordmill.runtime.session import changed_settings

ABBREVIATIONS = {
    form
    for lang, form, kind, _ in awkward.CUE_WORDS
    if (lang, kind) == ("en", "abbreviation")
}
TEXTS = st.lists(
    st.sampled_from([*awkward.WORDS, *awkward.SEPARATORS, *'..")']), max_size=80
).map("".join)


def assert_segmentation_matches_reference(spark, resources, texts):
    expected = [
        (f"d{doc_num}", sentence_num, word_num, *token)
        for doc_num, text in enumerate(texts, 1)
        for sentence_num, sentence in enumerate(
            brute_force.sentences(text, ABBREVIATIONS), 1
        )
        for word_num, token in enumerate(sentence, 1)
    ]
    words = segment_words(documents(spark, *texts), resources)
    assert_rows_equal(
        words.select(
            "identifier", "sentence_num", "word_num", "word", "start_char", "end_char"
        ),
        expected,
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=25, max_size=25))
def test_segmentation_matches_reference_on_generated_texts(spark, resources, texts):
    assert_segmentation_matches_reference(spark, resources, texts)


def test_sentence_endings_at_chunk_boundaries(spark, resources):
    assert_segmentation_matches_reference(spark, resources, awkward.HANDWRITTEN_TEXTS)


def test_running_totals_and_sentences_continue_across_blocks(spark, resources):
    texts = [
        *awkward.HANDWRITTEN_TEXTS,
        *(awkward.text(random.Random(seed)) for seed in range(200)),
    ]
    with changed_settings(spark, {BLOCK_CHUNKS_SETTING: "2"}):
        assert_segmentation_matches_reference(spark, resources, texts)


def test_texts_at_the_length_limit(spark, resources):
    texts = [
        "x" * 10**6,
        "1," * 500_000,
        "a" + " " * 999_999,
        "." + ")" * 99_997 + " a",
        "😀 word " * 142_857,
    ]
    assert_segmentation_matches_reference(spark, resources, texts)


def test_chunk_size_is_bounded_for_long_punctuation_runs(spark, resources):
    chunks = split_sentence_chunks(
        documents(spark, "." * 500, "a!" + ")" * 500, "Dr." * 500), resources
    )
    assert chunks.selectExpr("max(size(pieces))").first()[0] <= 16


def test_offsets_count_code_points(spark):
    words = tokenize(documents(spark, "😀 ok", "It cost 1,000,000.", "", " \n "))
    assert_rows_equal(
        words.select("identifier", "token_num", "word", "start_char", "end_char"),
        [
            ("d1", 1, "😀", 0, 1),
            ("d1", 2, "ok", 2, 4),
            ("d2", 1, "It", 0, 2),
            ("d2", 2, "cost", 3, 7),
            ("d2", 3, "1,000,000", 8, 17),
            ("d2", 4, ".", 17, 18),
        ],
    )


def test_abbreviations_are_language_specific(spark, resources):
    def get_sentences(lang):
        return split_sentences(
            documents(spark, "Dr. Lee left.", lang=lang), resources
        ).select("sentence_text")

    assert_rows_equal(get_sentences("en"), [("Dr. Lee left.",)])
    assert_rows_equal(get_sentences("fr"), [("Dr.",), ("Lee left.",)])


def test_expanded_contractions_keep_original_offsets(spark, resources):
    words = expand_contractions(
        segment_words(documents(spark, "Il va au parc.", lang="fr"), resources),
        resources,
    )
    assert_rows_equal(
        words.filter("word_num BETWEEN 3 AND 5").select(
            "word_num", "word", "expanded", "start_char", "end_char"
        ),
        [(3, "à", True, 6, 8), (4, "le", True, 6, 8), (5, "parc", False, 9, 13)],
    )
