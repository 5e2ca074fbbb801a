"""Queries that build resources and train models on the labeled tables, and predict on their held-out rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wordmill.learning import language_pack, lexicon, topics
from wordmill.learning.corrections import learn_corrections
from wordmill.learning.entity_spans import SpanRecognizer
from wordmill.learning.features import explode_treebank_words
from wordmill.learning.heldout import build_passage_documents
from wordmill.learning.learners import LearnedModel, train_and_evaluate
from wordmill.learning.parser import Parser
from wordmill.learning.sentiment import SentimentClassifier, extract_rated_post_features
from wordmill.learning.spanning_trees import TreeParser
from wordmill.learning.spans import (
    EntityRecognizer,
    SentenceSplitter,
    explode_passage_words,
)
from wordmill.learning.tag_sequences import SequenceTagger
from wordmill.learning.words import Inflector, Lemmatizer, Tagger
from wordmill.plans import words as word_jobs
from wordmill.plans.annotation import run
from wordmill.plans.learned import evaluate_on_raw_text, train_models, train_sentiment
from wordmill.plans.settings import RunSettings, Source
from wordmill.queries import inputs
from wordmill.runtime.joins import repartition_if_small
from wordmill.runtime.storage import create_scratch_folder
from wordmill.sources.catalog import Namespace
from wordmill.sources.resources import Resources
from wordmill.sources.tables import read_table, table_path

_PREDICTED_ARC_EXPRS = (
    "if(head = 0, word_num, head) AS predicted_head",
    "if(head = 0, 'ROOT', deprel) AS predicted_relation",
)


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_treebank_words(read_table(spark, data_dir, "treebank"))


def _predict_held_out(kind: type[LearnedModel], examples: DataFrame) -> DataFrame:
    return train_and_evaluate(
        kind, examples, create_scratch_folder(examples.sparkSession, "model")
    ).predictions


def _predict_held_out_words(
    spark: SparkSession, data_dir: str, kind: type[LearnedModel], *predicted: str
) -> DataFrame:
    return _predict_held_out(kind, _words(spark, data_dir)).selectExpr(
        "doc_key AS sentence_id", "word_num", "word", *predicted
    )


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lexicon from the training sentences and write it to a resource folder the tagging jobs can read."""
    path = table_path(create_scratch_folder(spark, "resources"), "lexicon")
    lexicon_df = lexicon.build_lexicon(_words(spark, data_dir).filter("fold = 'train'"))
    lexicon.as_lexicon_resource(lexicon_df).write.parquet(path)
    return spark.read.schema(lexicon_df.schema).parquet(path)


def build_suffix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the suffixes that predict a POS tag in the training sentences."""
    return lexicon.build_suffix_table(_words(spark, data_dir).filter("fold = 'train'"))


def build_language_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a language pack from the training sentences and rated posts, and return all its entries."""
    return language_pack.list_entries(
        Resources(spark, inputs.language_pack(spark, data_dir))
    )


def learn_tag_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to ten ordered correction rules per language for the rule-based tagger."""
    return learn_corrections(
        inputs.rule_tagged_treebank(spark, data_dir).filter("fold = 'train'")
    )


def learn_pos_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger and predict the POS tag of each held-out word."""
    return _predict_held_out_words(spark, data_dir, Tagger, "upos AS predicted_upos")


def learn_lemmatizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lemmatizer and predict the lemma of each held-out word."""
    return _predict_held_out_words(
        spark, data_dir, Lemmatizer, "lemma AS predicted_lemma"
    )


def learn_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the morphological features of each held-out word."""
    return _predict_held_out_words(
        spark, data_dir, Inflector, "feats AS predicted_feats"
    )


def learn_dependency_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a parser and predict the head and relation of each held-out word. A root is its own head."""
    return _predict_held_out_words(spark, data_dir, Parser, *_PREDICTED_ARC_EXPRS)


def learn_entity_recognizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an NER model and predict the entity tag of each held-out word."""
    return _predict_held_out_words(
        spark, data_dir, EntityRecognizer, "entity_tag AS predicted_tag"
    )


def learn_sentence_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentence splitter and predict whether each word in the held-out passages starts a sentence."""
    predictions = _predict_held_out(
        SentenceSplitter, explode_passage_words(read_table(spark, data_dir, "treebank"))
    )
    return predictions.select("passage_id", "token_num", "word", "starts_sentence")


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the sentiment of each held-out post."""
    features = extract_rated_post_features(
        read_table(spark, data_dir, "rated_posts"), Resources(spark, data_dir)
    )
    predictions = _predict_held_out(SentimentClassifier, features)
    return predictions.selectExpr(
        "doc_key AS rating_id", "sentiment AS predicted_sentiment"
    )


def _run_saved_model(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    task: str,
    source: Source,
    **more: object,
) -> DataFrame:
    target = Namespace.scratch(spark)
    settings = RunSettings(
        source,
        [task],
        target.name,
        target.location,
        "learned",
        resources=data_dir,
        model=folder,
    )
    return run(spark, replace(settings, **more)).read(task)


def _train_and_run_model(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    folder = create_scratch_folder(spark, "model")
    train_models(
        read_table(spark, data_dir, "treebank").filter("lang = 'en'"), [task], folder
    )
    return _run_saved_model(
        spark, data_dir, folder, task, inputs.posts_source(data_dir)
    )


def tag_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """POS-tag the posts with a model fitted on the English training sentences."""
    return _train_and_run_model(spark, data_dir, "pos")


def inflect_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict morphological features for the posts with models fitted on the English training sentences."""
    return _train_and_run_model(spark, data_dir, "morphology")


def parse_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dependency parsing on the posts with models fitted on the English training sentences."""
    return _train_and_run_model(spark, data_dir, "depparse")


def find_entities_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities from the posts with a model fitted on the English training sentences."""
    return _train_and_run_model(spark, data_dir, "ner")


def segment_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """POS-tag each post in its own language, using learned sentence boundaries and splitting contractions."""
    folder = create_scratch_folder(spark, "model")
    train_models(
        read_table(spark, data_dir, "treebank"), ["pos"], folder, learn_sentences=True
    )
    source = inputs.posts_source(data_dir, "lang")
    return _run_saved_model(
        spark,
        data_dir,
        folder,
        "pos",
        source,
        split_contractions=True,
        learned_sentences=True,
    )


def sentiment_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of each post with a classifier fitted on the manually rated training posts."""
    folder = create_scratch_folder(spark, "model")
    train_sentiment(
        read_table(spark, data_dir, "rated_posts"), Resources(spark, data_dir), folder
    )
    return _run_saved_model(
        spark, data_dir, folder, "sentiment", inputs.posts_source(data_dir)
    )


def annotate_heldout_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each word of the held-out raw text with the trained sentence splitter, tagger, parser and NER model."""
    words, _ = evaluate_on_raw_text(
        read_table(spark, data_dir, "treebank"), create_scratch_folder(spark, "model")
    )
    return words.selectExpr(
        "doc_key AS passage_id",
        *("start_char", "end_char", "word", "sentence_num", "word_num", "upos"),
        "if(head = 0, word_num, head) AS head_num",
        "if(head = 0, 'ROOT', deprel) AS relation",
        "entity_tag",
    )


def decode_spanning_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out word's candidate head scores and its arc in the sentence's maximum spanning tree."""
    return _predict_held_out_words(
        spark, data_dir, TreeParser, *_PREDICTED_ARC_EXPRS, "head_scores"
    )


def decode_tag_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out word's POS tag scores and its tag in the sentence's highest-scoring sequence."""
    return _predict_held_out_words(
        spark, data_dir, SequenceTagger, "upos AS predicted_upos", "tag_scores"
    )


def decode_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out candidate entity spans that score above 0, flagging each sentence's best set of spans."""
    words = _words(spark, data_dir)
    recognizer = train_and_evaluate(
        SpanRecognizer, words, create_scratch_folder(spark, "model")
    ).model
    return recognizer.candidates(words.filter("fold = 'test'")).selectExpr(
        "doc_key AS sentence_id",
        "first_num AS first_word",
        "last_num AS last_word",
        "type",
        "text",
        "score",
        "chosen",
    )


def tokenize_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tokenizer on the treebank and tokenize the posts and held-out text. Post tokens are saved for tagging."""
    treebank = read_table(spark, data_dir, "treebank")
    tokenizer = word_jobs.train_tokenizer(
        treebank, create_scratch_folder(spark, "model")
    )
    post_tokens = word_jobs.store_words(
        inputs.posts_source(data_dir, "lang"), tokenizer, Namespace.scratch(spark)
    )
    held_out_tokens = tokenizer.segment(
        build_passage_documents(treebank.filter("fold = 'test'"))
    )
    columns = ("identifier", "token_num", "word", "start_char", "end_char")
    return post_tokens.selectExpr("'posts' AS source", *columns).union(
        held_out_tokens.selectExpr("'treebank'", *columns)
    )


def tag_with_detected_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each post and POS-tag it with that language's resources."""
    folder = create_scratch_folder(spark, "model")
    word_jobs.train_language_detector(read_table(spark, data_dir, "treebank"), folder)
    source = inputs.posts_source(data_dir)
    return _run_saved_model(
        spark,
        data_dir,
        folder,
        "pos",
        source,
        backend="detected",
        split_contractions=True,
    )


def learn_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn contractions from annotator output and count their expansions in the posts.

    The posts are expanded with a language pack that contains only the learned contractions.
    """
    folder = create_scratch_folder(spark, "contractions")
    target = Namespace.scratch(spark)
    docs = repartition_if_small(read_table(spark, data_dir, "parsed_docs"), "doc_id")
    pack_path = f"{folder}/pack"
    contractions = word_jobs.learn_contractions(
        docs, f"{folder}/sentences", pack_path, target
    )
    words = word_jobs.expand_corpus(
        inputs.posts_source(data_dir, "lang"), Resources(spark, pack_path), target
    )
    part_counts = (
        words.filter("expanded")
        .groupBy("lang", words.contraction.alias("form"))
        .count()
    )
    return contractions.join(part_counts, ["lang", "form"], "left").selectExpr(
        *("lang", "form", "concat_ws(' ', expansion) AS expansion", "n_aligned"),
        "coalesce(count, 0) div size(expansion) AS n_expanded",
    )


def learn_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each word in the posts from its context, and predict a POS tag from the embedding."""
    folder = create_scratch_folder(spark, "model")
    word_jobs.learn_vectors(
        inputs.posts_source(data_dir, "lang"), folder, Namespace.scratch(spark)
    )
    return word_jobs.evaluate_vectors(read_table(spark, data_dir, "treebank"), folder)


def lemma_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model on noun lemmas and return each parsed document's topic distribution."""
    return topics.lemma_topics(inputs.parsed_docs(spark, data_dir, "lemma", "upos"))
