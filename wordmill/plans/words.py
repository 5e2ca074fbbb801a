"""Jobs for tokenization, language detection, contraction expansion and word vectors."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from wordmill.functions.text import strip_leading_space
from wordmill.learning import contractions
from wordmill.learning.features import explode_treebank_words
from wordmill.learning.language_pack import add_contractions
from wordmill.learning.languages import DEFAULT_MIN_FIT, LanguageDetector
from wordmill.learning.learners import BackoffTable, evaluate, report_scores
from wordmill.learning.tokenizer import Tokenizer
from wordmill.learning.vectors import WordVectors, build_tagger_hints
from wordmill.learning.words import Tagger
from wordmill.operators.documents import clean_documents, rejected_rows
from wordmill.operators.segment import expand_contractions, segment_words
from wordmill.plans.annotation import read_source
from wordmill.plans.settings import Source
from wordmill.runtime.joins import lookup, scoped_shuffle_sizing
from wordmill.runtime.session import run_concurrently
from wordmill.runtime.storage import materialize
from wordmill.sources.catalog import Namespace
from wordmill.sources.conllu import read_conllu, write_conllu
from wordmill.sources.resources import Resources

log = logging.getLogger(__name__)


def train_tokenizer(treebank: DataFrame, folder: str) -> Tokenizer:
    """Train a tokenizer on the training fold, save it in the model ``folder`` and report its test scores."""
    spark = treebank.sparkSession
    path = f"{folder}/tokens"
    tokenizer = Tokenizer.train(treebank.filter("fold = 'train'")).saved(spark, path)
    report_scores(
        spark, path, "Tokenizer", tokenizer.scores(treebank.filter("fold = 'test'"))
    )
    return tokenizer


def train_language_detector(
    treebank: DataFrame, folder: str, min_fit: float = DEFAULT_MIN_FIT
) -> LanguageDetector:
    """Train, save and evaluate the language detector for the ``detected`` backend, like :func:`train_tokenizer`."""
    spark = treebank.sparkSession
    path = f"{folder}/languages"
    detector = replace(
        LanguageDetector.train(treebank.filter("fold = 'train'")), min_fit=min_fit
    ).saved(spark, path)
    report_scores(
        spark,
        path,
        "LanguageDetector",
        detector.scores(treebank.filter("fold = 'test'")),
    )
    return detector


def store_words(
    source: Source, tokenizer: Tokenizer, target: Namespace, language: str = "en"
) -> DataFrame:
    """Tokenize a corpus, append it to ``<source>_words`` and return that table for a backend's ``annotate_words``.

    Rejected rows are written to ``<source>_set_aside``, as in the other jobs in this module that read a source.
    """
    target.write(
        tokenizer.segment(_load_documents(source, target, language)),
        f"{source.name}_words",
    )
    return target.read(f"{source.name}_words")


def learn_contractions(
    docs: DataFrame, export_folder: str, pack_path: str, target: Namespace
) -> DataFrame:
    """Extract contractions from nested annotator output, add them to a language pack and return them.

    Contractions are extracted from a CoNLL-U export of the sentences, which can also be opened in an annotation
    editor. Expansions that cannot be aligned with the source text are written to the ``unaligned_runs`` table.
    """
    spark = docs.sparkSession
    sentences = contractions.align_runs(docs)
    export_conllu = partial(
        write_conllu,
        contractions.as_treebank(sentences),
        export_folder,
        exact_forms=True,
    )
    write_unaligned = partial(
        target.write, contractions.unaligned_runs(sentences), "unaligned_runs"
    )
    log.info(
        "%d runs of expanded words do not align",
        run_concurrently(spark, write_unaligned, export_conllu)[0],
    )
    extracted = materialize(
        contractions.find_contractions(read_conllu(spark, export_folder)),
        "contractions",
    )
    add_contractions(extracted, pack_path)
    return extracted


def expand_corpus(
    source: Source, resources: Resources, target: Namespace, language: str = "en"
) -> DataFrame:
    """Expand a corpus's contractions, append its words to ``<source>_expanded_words`` and return that table.

    For expanded words, the ``contraction`` column holds the original surface form in lowercase.
    """
    documents = _load_documents(source, target, language)
    surface_form = when(col("expanded"), lower(strip_leading_space(col("piece"))))
    with scoped_shuffle_sizing(documents):
        words = expand_contractions(segment_words(documents, resources), resources)
        target.write(
            words.withColumn("contraction", surface_form).drop("piece"),
            f"{source.name}_expanded_words",
        )
    return target.read(f"{source.name}_expanded_words")


def learn_vectors(
    source: Source, folder: str, target: Namespace, language: str = "en"
) -> WordVectors:
    """Train vectors for all words in a corpus and save them in ``folder`` for use by ``train_models``."""
    return WordVectors.learn(_load_documents(source, target, language)).saved(
        target.spark, f"{folder}/vectors"
    )


def evaluate_vectors(treebank: DataFrame, folder: str) -> DataFrame:
    """Return the word vectors saved in ``folder`` with suggested tags inferred from the training fold.

    Reports tagger accuracy on out-of-vocabulary (OOV) test words, with and without the vectors.
    """
    spark = treebank.sparkSession
    words = explode_treebank_words(treebank)
    path = f"{folder}/vectors"
    training = words.filter("fold = 'train'")
    suggested = materialize(
        WordVectors.load(spark, path).suggest_tags(training), "tags"
    )
    vocabulary = materialize(
        training.selectExpr("lang", "lower(word) AS form").distinct(), "forms"
    )

    def score_oov(hints: BackoffTable | None) -> float | None:
        predictions = evaluate(
            Tagger.train(training, hints), words.filter("fold = 'test'")
        ).predictions
        predictions = predictions.withColumn("form", lower("word"))
        oov_words = lookup(
            predictions, vocabulary, ["lang", "form"], "left_anti", salt_by=["doc_key"]
        )
        return oov_words.selectExpr("avg(int(upos = gold.upos))").first()[0]

    score, baseline = run_concurrently(
        spark, *(partial(score_oov, h) for h in (build_tagger_hints(suggested), None))
    )
    report_scores(
        spark,
        path,
        "Tagging of unseen words",
        {"with_vectors": score, "without_vectors": baseline},
    )
    return suggested


def _load_documents(source: Source, target: Namespace, language: str) -> DataFrame:
    rows = read_source(target.spark, source)
    target.write(rejected_rows(rows), f"{source.name}_set_aside")
    return clean_documents(rows, None if source.language_column else language)
