"""Built-in model loaders for :func:`wordmill.operators.models.annotate_with_model`.

spaCy and Stanza are optional. They are imported lazily on the workers, and only by the loader that needs them.
"""

import importlib
import string
from types import ModuleType
from typing import Any

from wordmill.operators.models import (
    ALL_WORD_TASKS,
    Annotation,
    DistantHead,
    Model,
    Span,
    Word,
)

_ASCII_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The Stanza processors that each task needs. Stanza adds multi-word token (MWT) expansion for languages that have it.
_STANZA_PROCESSORS = {
    "ner": "tokenize,ner",
    "pos": "tokenize,pos,lemma",
    "morphology": "tokenize,pos,lemma",
    "depparse": "tokenize,pos,lemma,depparse",
    ALL_WORD_TASKS: "tokenize,pos,lemma,depparse",
}


def load_chain_baseline(lang: str, task: str) -> Model:
    """Return a baseline for parser evaluation: each line is a sentence and each word's head is the previous word."""

    def annotate(text: str) -> Annotation:
        sentences, start = [], 0
        for line in text.split("\n"):
            words = []
            for form in line.split(" "):
                end = start + len(form)
                if form:
                    lemma = (
                        form.lower()
                        if form.isascii()
                        else form.translate(_ASCII_LOWER_CASE)
                    )
                    words.append(
                        Word(
                            form,
                            start,
                            end,
                            lemma,
                            len(words),
                            "dep" if words else "root",
                        )
                    )
                start = end + 1
            if words:
                sentences.append(words)
        return Annotation(sentences)

    return annotate


def load_spacy(lang: str, task: str, package: str | None = None) -> Model:
    """Load the pretrained spaCy model ``package``, defaulting to the language's large model."""
    default_package = "en_core_web_lg" if lang == "en" else f"{lang}_core_news_lg"
    nlp = _optional_library("spacy").load(
        package or default_package, exclude=[] if task == "ner" else ["ner"]
    )

    def to_word(token: Any, sentence: Any) -> Word:
        head = token.head
        in_sentence = sentence.start <= head.i < sentence.end
        return Word(
            form=token.text,
            start_char=token.idx,
            end_char=token.idx + len(token.text),
            lemma=token.lemma_,
            head=head.i - sentence.start + 1 if in_sentence else 0,
            deprel=token.dep_,
            upos=token.pos_,
            xpos=token.tag_,
            feats=str(token.morph),
            distant_head=(
                None
                if in_sentence
                else DistantHead(
                    head.text, head.lemma_, head.idx, head.idx + len(head.text)
                )
            ),
        )

    def annotate(text: str) -> Annotation:
        doc = nlp(text)
        if task == "ner":
            return Annotation(
                entities=[
                    Span(span.label_, span.start_char, span.end_char)
                    for span in doc.ents
                ]
            )
        return Annotation(
            [[to_word(token, sentence) for token in sentence] for sentence in doc.sents]
        )

    return annotate


def load_stanza(lang: str, task: str, package: str | None = None) -> Model:
    """Load a pretrained Stanza model. It must already be installed on the workers, as downloads are disabled."""
    nlp = _optional_library("stanza").Pipeline(
        lang,
        package=package or "default",
        processors=_STANZA_PROCESSORS[task],
        download_method=None,
    )

    def to_word(word: Any) -> Word:
        text_and_offsets = (word.text, word.start_char, word.end_char)
        return Word(
            *text_and_offsets,
            word.lemma,
            word.head or 0,
            word.deprel,
            word.upos,
            word.xpos,
            word.feats,
        )

    def annotate(text: str) -> Annotation:
        doc = nlp(text)
        if task == "ner":
            return Annotation(
                entities=[
                    Span(span.type, span.start_char, span.end_char) for span in doc.ents
                ]
            )
        return Annotation(
            [[to_word(word) for word in sentence.words] for sentence in doc.sentences]
        )

    return annotate


def _optional_library(name: str) -> ModuleType:
    try:
        return importlib.import_module(name)
    except ImportError as error:
        raise ImportError(
            f"This backend needs {name} and its models on every executor"
        ) from error
