"""Tests for per-document model inference on the executors."""

import os
import re
import sys
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, documents, make_dataframe
from wordmill.operators.loaders import load_spacy, load_stanza
from wordmill.operators.models import Annotation, DistantHead, Span, Word
from wordmill.plans.backends import ModelBackend
from wordmill.queries.jobs import custom_model_job

TEXT = "😀 Who left? Ada"


@pytest.fixture
def loader():
    """Return a loader for a stub model whose fixed annotation is tagged with the requested language and task."""

    def load(lang, task):
        distant_head = DistantHead("left", "leave", 6, 10)
        question = [
            Word(
                "Who",
                2,
                5,
                "who",
                2,
                "nsubj",
                "PRON",
                f"{lang}-{task}",
                "PronType=Int,Rel|Poss=Yes",
            ),
            Word("left", 6, 10, "leave", 0, "root", "VERB"),
        ]
        answer = [
            Word("Ada", 12, 15, "Ada", 0, "nsubj", "PROPN", distant_head=distant_head)
        ]
        return lambda text: (
            Annotation([question, answer], [Span("PERSON", 12, 15)])
            if text
            else Annotation()
        )

    return load


def test_entities_are_sliced_by_code_point(spark, loader):
    assert_rows_equal(
        ModelBackend(loader).annotate(documents(spark, TEXT, ""), "ner"),
        [("d1", "Ada", "PERSON", 12, 15)],
    )


def test_loader_receives_language_and_task(spark, loader):
    result_df = ModelBackend(loader).annotate(
        documents(spark, TEXT, "", lang="de"), "pos"
    )
    assert_rows_equal(
        result_df.select("word_id", "xpos"),
        [("d1_1_1", "de-pos"), ("d1_1_2", None), ("d1_2_1", None)],
    )


def test_depparse_handles_roots_and_cross_sentence_heads(spark, loader):
    assert_rows_equal(
        ModelBackend(loader).annotate(documents(spark, TEXT), "depparse"),
        [
            (
                "d1",
                1,
                1,
                "d1_1_1",
                "Who",
                "who",
                2,
                5,
                "nsubj",
                "2",
                "d1_1_2",
                "left",
                "leave",
                6,
                10,
            ),
            (
                "d1",
                1,
                2,
                "d1_1_2",
                "left",
                "leave",
                6,
                10,
                "ROOT",
                "2",
                "d1_1_2",
                "left",
                "leave",
                6,
                10,
            ),
            (
                "d1",
                2,
                1,
                "d1_2_1",
                "Ada",
                "Ada",
                12,
                15,
                "nsubj",
                "0",
                "d1_2_0",
                "left",
                "leave",
                6,
                10,
            ),
        ],
    )


@pytest.mark.parametrize(("first_only", "value"), [(False, "Int,Rel"), (True, "Int")])
def test_multi_valued_features(spark, loader, first_only, value):
    result_df = ModelBackend(loader, first_feature_only=first_only).annotate(
        documents(spark, TEXT), "morphology"
    )
    assert_rows_equal(
        result_df.select("word", "features_PronType"),
        [("Who", value), ("left", None), ("Ada", None)],
    )


def test_model_is_loaded_once_per_worker_and_language(spark):
    def load(lang, task):
        load_marker = Word(str(os.getpid()), lemma=lang, xpos=uuid.uuid4().hex)
        return lambda text: Annotation([[load_marker]])

    rows = [(str(i), "en" if i % 2 else "de", "text") for i in range(400)]
    corpus_df = make_dataframe(
        spark, rows, "identifier string, lang string, text string"
    ).repartition(40)
    loads = (
        ModelBackend(load)
        .annotate(corpus_df, "pos")
        .select("word", "lemma", "xpos")
        .distinct()
        .collect()
    )
    assert len(loads) == len({(worker_pid, lang) for worker_pid, lang, _ in loads})


def test_model_runs_once_per_document_for_all_word_tables(spark, loader):
    call_count = spark.sparkContext.accumulator(0)

    def load_with_counter(lang, task):
        model = loader(lang, task)
        return lambda text: call_count.add(1) or model(text)

    tables = ModelBackend(load_with_counter).annotate_all(
        documents(spark, TEXT, TEXT), ["pos", "depparse", "morphology"]
    )
    assert [len(df.collect()) for df in tables.values()] == [6, 6, 6]
    assert tables["pos"].filter("xpos = 'en-words'").count() == call_count.value == 2


def test_chain_baseline_job(spark, awkward_dir):
    expected = []
    for document in pq.read_table(f"{awkward_dir}/documents.parquet").to_pylist():
        text, doc_id = document["text"] or "", document["doc_id"]
        lines = [
            list(re.compile("[^ ]+").finditer(text, *line.span()))
            for line in re.finditer("[^\n]+", text)
        ]
        for sentence_num, line in enumerate(filter(None, lines), 1):
            words = [
                (
                    f"{doc_id}_{sentence_num}_{num}",
                    word[0],
                    word[0].encode().lower().decode(),
                    *word.span(),
                )
                for num, word in enumerate(line, 1)
            ]
            for num, word in enumerate(words, 1):
                relation, head = ("dep", num - 1) if num > 1 else ("ROOT", 1)
                expected.append(
                    (
                        str(doc_id),
                        sentence_num,
                        num,
                        *word,
                        relation,
                        str(head),
                        *words[head - 1],
                    )
                )
    assert_rows_equal(custom_model_job(spark, awkward_dir), expected)


# spaCy and Stanza are optional dependencies, so the next two tests use stubs with their documented attributes.


def test_spacy_output_is_converted_to_annotation(monkeypatch):
    class Sentence(list):
        start, end = 1, 3

    def make_token(index, text, offset, relation):
        return SimpleNamespace(
            i=index,
            text=text,
            idx=offset,
            lemma_=text,
            dep_=relation,
            pos_="X",
            tag_="Y",
            morph="",
        )

    distant_head = make_token(0, "far", 0, "ROOT")
    root = make_token(1, "go", 4, "ROOT")
    dependent = make_token(2, "on", 7, "prt")
    root.head, dependent.head = root, distant_head
    entity = SimpleNamespace(label_="ORG", start_char=0, end_char=3)
    doc = SimpleNamespace(sents=[Sentence([root, dependent])], ents=[entity])
    monkeypatch.setitem(
        sys.modules,
        "spacy",
        SimpleNamespace(load=lambda name, exclude: lambda text: doc),
    )
    assert load_spacy("en", "ner")("far go on") == Annotation(
        entities=[Span("ORG", 0, 3)]
    )
    assert load_spacy("en", "depparse")("far go on").sentences == [
        [
            Word("go", 4, 6, "go", 1, "ROOT", "X", "Y", ""),
            Word(
                "on",
                7,
                9,
                "on",
                0,
                "prt",
                "X",
                "Y",
                "",
                DistantHead("far", "far", 0, 3),
            ),
        ]
    ]


def test_stanza_output_is_converted_to_annotation(monkeypatch):
    unset_attrs = dict.fromkeys(["start_char", "end_char", "head", "deprel", "xpos"])
    word = SimpleNamespace(
        text="le", lemma="le", upos="DET", feats="A=b", **unset_attrs
    )
    doc = SimpleNamespace(sentences=[SimpleNamespace(words=[word])])
    monkeypatch.setitem(
        sys.modules,
        "stanza",
        SimpleNamespace(Pipeline=lambda lang, **options: lambda text: doc),
    )
    assert load_stanza("fr", "pos")("au").sentences == [
        [Word("le", lemma="le", upos="DET", feats="A=b")]
    ]


def test_import_error_names_missing_library(monkeypatch):
    monkeypatch.setitem(sys.modules, "stanza", None)
    with pytest.raises(ImportError, match="needs stanza"):
        load_stanza("en", "pos")
