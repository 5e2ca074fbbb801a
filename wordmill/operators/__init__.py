"""DataFrame transformations from source rows to the result tables.

The operators share these intermediate schemas:

documents
    ``doc_key, identifier, lang, text``; one row per document, with ``doc_key`` as the unique key.
words
    The document's columns without ``text``, plus ``sentence_num, word_num, word, start_char, end_char``.
    Tagging adds ``lemma, upos, xpos, feats``.
arcs
    Words with ``relation``, ``head_num`` and ``head``, a struct of ``word, lemma, start_char, end_char``.
mentions
    ``identifier, text, type, start_char, end_char``.
"""
