"""Entity mention extraction using a gazetteer and numeric patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from wordmill.functions.arrays import drop_overlaps
from wordmill.functions.text import split_words, strip_leading_space
from wordmill.operators.segment import (
    split_chunks,
    split_sentence_chunks,
    explode_chunk_tokens,
    explode_chunk_words,
)
from wordmill.runtime.joins import lookup_words
from wordmill.sources.resources import Resources

# Entity types for people, organizations and places.
NAME_TYPES = ("PERSON", "ORG", "GPE")

CURRENCY_SIGNS = "$€£"
_NUMBER = "[0-9]++(?:[.,][0-9]++)*+"
_NUMERIC_TYPE_PATTERNS = {
    "MONEY": f"[{CURRENCY_SIGNS}]{_NUMBER}",
    "PERCENT": f"{_NUMBER}%",
    "DATE": "(?:1[0-9]|20)[0-9]{2}",
    "CARDINAL": _NUMBER,
}


def find_mentions(documents: DataFrame, resources: Resources) -> DataFrame:
    """Return one row per entity mention, with its ``doc_key``.

    A candidate is a word n-gram that matches a gazetteer phrase or is a monetary amount, percentage, year or
    number. Scanning left to right, the longest candidate that overlaps no earlier mention is kept.
    """
    return select_mentions(mark_candidates(documents, resources))


def mark_candidates(
    documents: DataFrame, resources: Resources, in_sentences: bool = False
) -> DataFrame:
    """Return the documents' words, repeated for each n-gram checked at that word; ``attempt`` indexes these from 0.

    Each n-gram has a ``text``, and a ``type`` if it is a candidate. N-grams are only built from words that start a
    phrase or number, and only at the lengths of those phrases. The cost per word therefore does not grow with the
    gazetteer, however many phrases share a first word. Sentence numbering is opt-in via ``in_sentences`` because
    it requires the abbreviation list.
    """
    gazetteer = resources.table("gazetteer")
    phrase_words = split_words(col("phrase"))
    lengths_by_first_word = gazetteer.groupBy(get(phrase_words, 0).alias("word")).agg(
        collect_set(size(phrase_words)).alias("lengths")
    )
    # Bitwise NOT reverses the priority order without overflowing on the minimum value.
    phrase_types = gazetteer.groupBy(col("phrase").alias("text")).agg(
        expr("min(struct(~priority, entity_type)).entity_type AS listed_type")
    )

    context = (0, max(resources.longest_phrase - 1, 1))
    if in_sentences:
        words = explode_chunk_words(
            split_sentence_chunks(documents, resources, context=context)
        )
    else:
        words = explode_chunk_tokens(split_chunks(documents, context))
    starts_number = expr("left(word, 1) BETWEEN '0' AND '9'") | col("word").isin(
        *CURRENCY_SIGNS
    )
    ngram_lengths = "if(opens_number, array_union(coalesce(lengths, array()), array(1, 2)), lengths)"
    ngram_text = expr(
        "if(n_words IS NULL, NULL, concat_ws('', slice(context, piece_index + 1, n_words)))"
    )
    ngrams = (
        lookup_words(words, lengths_by_first_word, ["word"])
        .withColumn("opens_number", starts_number)
        .selectExpr("*", f"posexplode_outer({ngram_lengths}) AS (attempt, n_words)")
        .withColumns(
            {
                "attempt": expr("coalesce(attempt, 0)"),
                "text": strip_leading_space(ngram_text),
            }
        )
        .drop("context", "context_start", "lengths")
    )
    numeric_type = when(col("opens_number"), _numeric_type(col("text")))
    labeled = lookup_words(ngrams, phrase_types, ["text"])
    return labeled.withColumn("type", coalesce("listed_type", numeric_type))


def select_mentions(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the leftmost-longest non-overlapping candidates, keeping ``extra_columns`` from their first word."""
    columns = ["end_char", "text", "type", *extra_columns]
    longest_first = struct("start_char", -col("end_char"), *columns)
    per_document = (
        candidates.filter("type IS NOT NULL")
        .withColumn("end_char", expr("start_char + length(text)"))
        .groupBy("doc_key", "identifier")
        .agg(sort_array(collect_list(longest_first)).alias("candidates"))
    )
    mentions = per_document.select(
        "doc_key", "identifier", inline(drop_overlaps(col("candidates")))
    )
    return mentions.select("doc_key", "identifier", "start_char", *columns)


def _numeric_type(text: Column) -> Column:
    return coalesce(
        *(
            when(text.rlike(rf"\A{regex}\z"), name)
            for name, regex in _NUMERIC_TYPE_PATTERNS.items()
        )
    )
