"""Vocabulary, morphology and syntax analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from wordmill.analytics import (
    inflection,
    networks,
    relations,
    sketches,
    syntax,
    vocabulary,
)
from wordmill.operators.nested import explode_words
from wordmill.plans.backends import RulesBackend
from wordmill.queries import inputs
from wordmill.runtime.joins import repartition_if_small
from wordmill.sources.resources import Resources
from wordmill.sources.tables import read_table

CONCORDANCE_LEMMAS = ("plan", "support", "say")


def lemma_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lemma frequencies in the posts, per language."""
    backend = RulesBackend(Resources(spark, data_dir), split_contractions=True)
    return vocabulary.compute_lemma_frequencies(
        backend.tagged_words(inputs.multilingual_posts(spark, data_dir))
    )


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence of ``CONCORDANCE_LEMMAS`` in the posts, with five words of context on either side."""
    return vocabulary.build_concordance(
        inputs.english_posts(spark, data_dir),
        Resources(spark, data_dir),
        CONCORDANCE_LEMMAS,
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lemma bigrams that occur at least five times, with their lift."""
    return vocabulary.find_collocations(
        inputs.parsed_docs(spark, data_dir, "lemma", "upos")
    )


def noun_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count multi-word noun phrases in the parsed documents."""
    return vocabulary.count_noun_phrases(
        inputs.parsed_docs(spark, data_dir, "form", "upos")
    )


def account_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most distinctive nouns and proper nouns for each account."""
    return vocabulary.extract_account_keywords(inputs.parsed_tokens(spark, data_dir))


def document_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute style metrics for each parsed document."""
    return vocabulary.compute_document_profiles(inputs.parsed_tokens(spark, data_dir))


def parse_feature_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode morphological feature strings into one row per word, feature and value."""
    return inflection.explode_features(
        explode_words(inputs.parsed_docs(spark, data_dir, "feats"))
    )


def morphology_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each morphological feature per language and part of speech."""
    return inflection.compute_morphology_profile(
        explode_words(inputs.parsed_docs(spark, data_dir, "upos", "feats"))
    )


def combined_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parsed word with its tags, dependency arc, features and entity tag."""
    fields = (
        "form",
        "lemma",
        "upos",
        "feats",
        "head",
        "deprel",
        "start_char",
        "end_char",
    )
    return relations.flatten_word_annotations(
        inputs.parsed_docs(spark, data_dir, *fields)
    )


def subject_verb_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract subject-verb-object triples from the parsed documents."""
    return syntax.extract_svo_triples(
        inputs.parsed_docs(spark, data_dir, "lemma", "upos", "feats", "head", "deprel")
    )


def subtree_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the phrase formed by the dependency subtree of each subject and object."""
    return syntax.extract_subtree_phrases(
        inputs.parsed_docs(spark, data_dir, "form", "head", "deprel")
    )


def word_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most typical dependents of each noun and verb, per relation."""
    return syntax.build_word_sketches(inputs.parsed_tokens(spark, data_dir))


def dependency_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's depth and root in its dependency tree."""
    return syntax.compute_dependency_depths(inputs.parsed_tokens(spark, data_dir))


def propagate_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity scores across coordinated adjectives."""
    docs = inputs.parsed_docs(spark, data_dir, "form", "upos", "head", "deprel")
    return networks.propagate_polarity(docs, read_table(spark, data_dir, "polarity"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words in the long documents."""
    documents = inputs.long_documents(spark, data_dir, name_unknown_language=True)
    return sketches.estimate_vocabulary_sizes(
        repartition_if_small(documents, "doc_key")
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent trigrams in the posts, with approximate counts."""
    trigrams = sketches.extract_trigrams(
        inputs.english_posts(spark, data_dir), Resources(spark, data_dir)
    )
    return sketches.find_frequent_phrases(trigrams).withColumnRenamed(
        "n_total", "n_trigrams"
    )


def approx_sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence length percentiles for the long documents."""
    documents = inputs.long_documents(spark, data_dir, name_unknown_language=True)
    return sketches.compute_sentence_length_percentiles(
        documents, Resources(spark, data_dir)
    )
