"""Align treebank annotations with the tokenizer's output.

A treebank keeps ``Mr.`` and ``...`` whole and splits ``do`` from ``n’t``; the tokenizer does the opposite. A model
that labels raw text must be trained on the same tokenization it will see at inference time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
)

from wordmill.functions.arrays import let, once
from wordmill.functions.text import (
    SPACE,
    split_pieces,
    starts_with_category,
    strip_leading_space,
)


def detokenize(words: Column) -> Column:
    """Concatenate treebank word forms, adding a space after each word that has ``space_after`` set."""
    return concat_ws("", transform(words, _form_with_trailing_space))


def retokenize(treebank: DataFrame) -> DataFrame:
    """Replace each sentence's ``words`` with the tokens that the tokenizer produces from its text.

    A token inherits the labels of the word in which it starts. When a word is split, its first token keeps the
    dependency arc. The remaining tokens attach to the first and continue its entity mention, and punctuation among
    them is tagged as such. Only tokens that match a whole word have a lemma.
    """
    words, pieces = col("words"), col("pieces")

    def build_char_map(texts: Column, start_offsets_from_end: Column) -> Column:
        """Return one struct per character: the ``index`` of its text, and whether the text's word ``starts`` there."""

        def build_char_entries(text: Column, index: Column) -> Column:
            return transform(
                sequence(length(text), lit(1)),
                lambda remaining: struct(
                    index.alias("index"),
                    (remaining == get(start_offsets_from_end, index)).alias("starts"),
                ),
            )

        return flatten(transform(texts, build_char_entries))

    def build_char_map_if_needed(texts: Column, suffixes_col: str) -> Column:
        return when(
            ~col("is_alike"),
            let(
                _text_lengths(suffixes_col),
                lambda lengths: build_char_map(texts, lengths),
            ),
        )

    def align_start_indices(source_col: str, target_col: str) -> Column:
        target_indices = F.filter(
            target_col, lambda _, position: get(source_col, position).starts
        )["index"]
        return when(
            col("is_alike"), transform("tokens", lambda _, index: index)
        ).otherwise(target_indices)

    aligned = (
        treebank.withColumn("pieces", once(split_pieces(detokenize(words))))
        .withColumn(
            "tokens", transform(pieces, lambda piece: strip_leading_space(piece))
        )
        .withColumn("spaced", transform(words, _form_with_trailing_space))
        # Skip character-level alignment when the tokens already match the words.
        .withColumn("is_alike", col("tokens").eqNullSafe(words.form))
        .withColumn(
            "word_chars", build_char_map_if_needed(col("spaced"), suffixes_col="spaced")
        )
        .withColumn(
            "token_chars", build_char_map_if_needed(pieces, suffixes_col="tokens")
        )
        .withColumn(
            "owners", once(align_start_indices("token_chars", target_col="word_chars"))
        )
        .withColumn(
            "homes", once(align_start_indices("word_chars", target_col="token_chars"))
        )
    )
    return aligned.withColumn("words", once(transform("tokens", _labelled))).select(
        *treebank.columns
    )


def _labelled(token: Column, index: Column) -> Column:
    """Build a token's annotation struct from the treebank word it is aligned with.

    ``owners`` maps each token to the index of its word; ``homes`` maps each word to the token in which it starts.
    """
    word_index = get("owners", index)
    word = get("words", word_index)
    first_token_index = get("homes", word_index)
    is_first = first_token_index == index
    is_split_punct = (token != word.form) & starts_with_category(token, "P")

    def remap_head(head: Column) -> Column:
        return when(head == 0, 0).otherwise(get("homes", head - 1) + 1)

    # If a word and its head share a token, use the head's arc to avoid a self-loop.
    arc = when(
        remap_head(word.head) == index + 1, get("words", word.head - 1)
    ).otherwise(word)
    next_has_leading_space = get("pieces", index + 1).rlike(rf"\A{SPACE}")
    labels = {
        "form": token,
        "space_after": coalesce(
            next_has_leading_space, element_at("words", -1).space_after
        ),
        "lemma": when(token == word.form, word.lemma),
        "upos": when(is_split_punct, "PUNCT").otherwise(word.upos),
        "xpos": when(~is_split_punct, word.xpos),
        "feats": when(~is_split_punct, word.feats),
        "head": when(is_first, remap_head(arc.head)).otherwise(first_token_index + 1),
        "deprel": when(is_first, arc.deprel)
        .when(is_split_punct, "punct")
        .otherwise("dep"),
        "entity_tag": when(is_first, word.entity_tag).otherwise(
            regexp_replace(word.entity_tag, "^B-", "I-")
        ),
    }
    return struct(*(label.alias(name) for name, label in labels.items()))


def _form_with_trailing_space(word: Column) -> Column:
    return concat(word.form, when(word.space_after, " ").otherwise(""))


def _text_lengths(texts_col: str) -> Column:
    return transform(texts_col, lambda text: length(text))
