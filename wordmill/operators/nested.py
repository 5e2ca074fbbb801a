"""Operators for nested annotator output: one row per document, with arrays of sentences and entities.

A document's annotation is held in a single row, so these are all narrow transformations that need no
shuffle. All functions preserve the document's other columns and add ``identifier`` (``doc_id`` cast to string).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wordmill.functions.arrays import chunk_array, let
from wordmill.functions.text import paginate, slice_pages
from wordmill.functions.trees import ends_of_chains

_PART_WORDS = 32


def with_identifier(df: DataFrame) -> DataFrame:
    return df.withColumn("identifier", expr("string(doc_id)"))


def word_at(words: Column, position: Column) -> Column:
    """Return the word at a 1-based position, or null if the position is out of range."""
    return when(position > 0, get(words, position - 1))


def head_position(word: Column, index: Column) -> Column:
    """Return the head position of the word at 0-based ``index``. A root is its own head, regardless of ``head``."""
    return when(word.deprel == "root", index + 1).otherwise(word.head)


def parent_indexes(words: Column) -> Column:
    """Return parent indexes for :mod:`wordmill.functions.trees`. A word with no head in range is its own parent."""
    return transform(
        words,
        lambda word, i: when(
            word.head.between(1, size(words)), word.head - 1
        ).otherwise(i),
    )


def check_tree(words: Column) -> Column:
    """Return a struct of ``n_roots, n_bad_heads, n_unrooted, is_tree`` for a sentence. Only ``head`` is checked."""

    def with_is_tree(counts: Column) -> Column:
        return counts.withField(
            "is_tree", (counts.n_roots == 1) & (counts.n_unrooted == 0)
        )

    checks = {
        "n_roots": F.filter(words, lambda word: word.head == 0),
        "n_bad_heads": F.filter(words, lambda word: ~word.head.between(0, size(words))),
        "n_unrooted": F.filter(
            ends_of_chains(parent_indexes(words)), lambda end: get(words, end).head != 0
        ),
    }
    return let(
        struct(
            *(
                size(matches).cast("long").alias(name)
                for name, matches in checks.items()
            )
        ),
        with_is_tree,
    )


def filter_entities(types: Sequence[str] | None) -> Column:
    """Return the document's entities of the given types, or all entities if ``types`` is None."""
    if types is None:
        return col("entities")
    return F.filter("entities", lambda entity: entity.entity_type.isin(*types))


def mention_array(types: Sequence[str] | None = None) -> Column:
    """Return the document's mentions as structs of ``type, entity, text, start_char, end_char``.

    ``text`` is the substring of ``body`` covered by the span, and ``entity`` is that text in lowercase.
    """

    def build_mention(span: Column, text: Column) -> Column:
        return struct(
            span.entity_type.alias("type"),
            lower(text).alias("entity"),
            text.alias("text"),
            span.start_char.alias("start_char"),
            span.end_char.alias("end_char"),
        )

    def extract_mentions(pages: Column) -> Column:
        spans = filter_entities(types)
        texts = transform(
            spans, lambda span: slice_pages(pages, span.start_char, span.end_char)
        )
        return zip_with(spans, texts, build_mention)

    return let(paginate(col("body")), extract_mentions)


def is_within_span(word: Column, span: Column) -> Column:
    """Check whether a word is fully contained in a span; null if it has no offsets."""
    return (word.start_char >= span.start_char) & (word.end_char <= span.end_char)


def span_of(words: Column) -> Column:
    """Return a struct of ``words`` and their minimum and maximum character offsets."""
    offsets = concat(words.start_char, words.end_char)
    return struct(
        words.alias("words"),
        array_min(offsets).alias("start_char"),
        array_max(offsets).alias("end_char"),
    )


def sentence_spans() -> Column:
    """Return the :func:`span_of` struct for each sentence in the document, with its ``sentence_num``."""
    return transform(
        "sentences",
        lambda words, index: span_of(words).withField("sentence_num", index + 1),
    )


def part_spans() -> Column:
    """Like :func:`sentence_spans`, but for short sentence parts. ``first_num`` is the number of a part's first word.

    Matching a mention against only the overlapping parts keeps the cost independent of sentence length.
    """

    def split_sentence(words: Column, index: Column) -> Column:
        def build_span(part: Column, i: Column) -> Column:
            return (
                span_of(part)
                .withField("sentence_num", index + 1)
                .withField("first_num", i * _PART_WORDS + 1)
            )

        return transform(chunk_array(words, _PART_WORDS), build_span)

    return flatten(transform("sentences", split_sentence))


def explode_sentences(docs: DataFrame) -> DataFrame:
    """Return one row per sentence, with ``sentence_num`` and the ``words`` array."""
    sentences = with_identifier(docs).select(
        "*", posexplode("sentences").alias("sentence_num", "words")
    )
    return sentences.withColumn("sentence_num", expr("sentence_num + 1L")).drop(
        "sentences", "entities", "body"
    )


def explode_words(docs: DataFrame) -> DataFrame:
    """Return one row per word, with ``form`` renamed to ``word`` and the annotator's other fields unchanged."""
    return _explode_word_rows(explode_sentences(docs))


def explode_arcs(docs: DataFrame) -> DataFrame:
    return sentence_arcs(explode_sentences(docs))


def sentence_arcs(sentences: DataFrame) -> DataFrame:
    """Return one dependency arc per word. Invalid trees pass through; an out-of-range head gives a null ``head``.

    Words may have a ``distant_head`` struct, which describes a head in another sentence.
    """
    heads = transform(
        "words", lambda word, index: word_at(col("words"), head_position(word, index))
    )
    words = _explode_word_rows(sentences, head_word=heads)
    head = col("head_word").withField("word", col("head_word.form"))
    if "distant_head" in words.columns:
        fields = ("word", "lemma", "start_char", "end_char")
        head = coalesce(
            "distant_head", struct(*(head[field].alias(field) for field in fields))
        )
    arcs = words.withColumns(
        {
            "relation": expr("if(deprel = 'root', 'ROOT', deprel)"),
            "head_num": head_position(struct("deprel", "head"), col("word_num") - 1),
            "head": head,
        }
    )
    return arcs.drop("head_word")


def explode_mentions(docs: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Return one row per mention, with the fields of :func:`mention_array`."""
    return (
        with_identifier(docs)
        .select("*", inline(mention_array(types)))
        .drop("sentences", "entities", "body")
    )


def explode_counted_mentions(
    docs: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`explode_mentions`, with ``is_first`` set on one mention per document, type and entity.

    Counting that flag gives document counts without a distinct aggregate, so it also works in streaming queries.
    """

    def flag_first_occurrences(sorted_mentions: Column) -> Column:
        def with_is_first(mention: Column, index: Column) -> Column:
            previous = get(sorted_mentions, index - 1)
            is_duplicate = previous.type.eqNullSafe(
                mention.type
            ) & previous.entity.eqNullSafe(mention.entity)
            return mention.withField("is_first", ~is_duplicate)

        return transform(sorted_mentions, with_is_first)

    mentions = let(sort_array(mention_array(types)), flag_first_occurrences)
    return (
        with_identifier(docs)
        .select("*", inline(mentions))
        .drop("sentences", "entities", "body")
    )


def _explode_word_rows(sentences: DataFrame, **arrays: Column) -> DataFrame:
    """Explode ``words`` together with parallel arrays that have one element per word."""
    zipped = arrays_zip("words", *(array.alias(name) for name, array in arrays.items()))
    other_cols = [column for column in sentences.columns if column != "words"]
    df = sentences.select(*other_cols, posexplode(zipped).alias("index", "item"))
    words = df.select(
        *other_cols,
        expr("index + 1L AS word_num"),
        "item.words.*",
        *(f"item.{key}" for key in arrays),
    )
    return words.withColumnRenamed("form", "word")
