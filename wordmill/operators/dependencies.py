"""Dependency parsing from POS tags using nearest-head rules (based on Martínez Alonso et al., 2017)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    nth_value,
    struct,
    when,
)

NOMINALS = ("NOUN", "PROPN", "PRON")

# Universal Dependencies relations, keyed by the dependent's POS tag.
_TO_NEXT_NOMINAL = {"DET": "det", "ADJ": "amod", "NUM": "nummod", "ADP": "case"}
_TO_NEXT_VERB = {"AUX": "aux", "PART": "advmod", "ADV": "advmod"}
_TO_ROOT = {
    "PUNCT": "punct",
    "CCONJ": "cc",
    "SCONJ": "mark",
    "VERB": "conj",
    "INTJ": "discourse",
}


def attach_heads(words: DataFrame) -> DataFrame:
    """Assign a head and a dependency relation to each tagged word.

    The root is the sentence's first verb, falling back to its first nominal, then its first word. Modifiers attach
    to the next nominal or verb, nominals to the previous verb, and all remaining words to the root. Arcs only
    go from modifier to nominal to verb to root, so each sentence forms a single tree.

    All heads are found in a single pass over each sentence, without a self-join or a shuffle of words.
    """
    ordered_window = Window.partitionBy("doc_key", "sentence_num").orderBy("word_num")
    sentence_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upos = col("upos")
    is_nominal = upos.isin(*NOMINALS)

    def nearest_non_null(offset_function: str, column: str) -> Column:
        return expr(
            f"{offset_function}({column}) IGNORE NULLS OVER (PARTITION BY doc_key, sentence_num ORDER BY word_num)"
        )

    def first_non_null(column: str) -> Column:
        return nth_value(column, 1, ignoreNulls=True).over(sentence_window)

    word_struct = struct("word_num", "word", "lemma", "start_char", "end_char")
    candidates = words.withColumns(
        {
            "itself": word_struct,
            "verb": when(upos == "VERB", word_struct),
            "nominal": when(is_nominal, word_struct),
        }
    )
    with_governors = candidates.withColumns(
        {
            "root": coalesce(
                first_non_null("verb"),
                first_non_null("nominal"),
                first_non_null("itself"),
            ),
            "governor": when(
                upos.isin(*_TO_NEXT_NOMINAL), nearest_non_null("lead", "nominal")
            )
            .when(upos.isin(*_TO_NEXT_VERB), nearest_non_null("lead", "verb"))
            .when(is_nominal, nearest_non_null("lag", "verb")),
        }
    )

    relation = (
        when(expr("word_num = root.word_num"), "ROOT")
        .when(is_nominal & isnotnull("governor"), "obj")
        .when(is_nominal, expr("if(word_num < root.word_num, 'nsubj', 'nmod')"))
    )
    for tag, deprel in (_TO_NEXT_NOMINAL | _TO_NEXT_VERB | _TO_ROOT).items():
        relation = relation.when(upos == tag, deprel)
    head = coalesce("governor", "root")
    arcs = with_governors.withColumns(
        {"relation": relation.otherwise("dep"), "head_num": head.word_num, "head": head}
    )
    return arcs.drop("itself", "verb", "nominal", "root", "governor")
