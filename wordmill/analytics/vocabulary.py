"""Corpus vocabulary analytics: lemma frequencies, concordances, collocations, keywords and document profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    log,
    lower,
    transform,
    when,
)

from wordmill.functions.arrays import ngrams, once
from wordmill.functions.keys import word_id
from wordmill.functions.text import strip_leading_space
from wordmill.operators import flat
from wordmill.operators.nested import explode_sentences
from wordmill.operators.ranking import top_per_group
from wordmill.operators.segment import split_sentence_chunks, explode_chunk_words
from wordmill.operators.tagging import tag_words
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize
from wordmill.sources.resources import Resources

CONTENT_WORD_TAGS = ("NOUN", "PROPN", "VERB", "ADJ", "ADV")


def compute_lemma_frequencies(tagged_words: DataFrame) -> DataFrame:
    """Compute counts and frequency per million by language, lemma and POS tag, excluding punctuation and symbols."""
    counts = materialize(
        tagged_words.withColumn("upos", once(col("upos")))
        .filter("upos NOT IN ('PUNCT', 'SYM')")
        .groupBy("lang", "lemma", "upos")
        .agg(
            count("*").alias("n_words"),
            count_distinct("identifier").alias("n_identifiers"),
            count_distinct(lower("word")).alias("n_forms"),
        ),
        "lemma-counts",
    )
    totals = counts.groupBy("lang").agg(F.sum("n_words").alias("total"))
    counts_with_totals = lookup(counts, totals, ["lang"], salt_by=["lemma"])
    return counts_with_totals.withColumn(
        "per_million", expr("n_words * 1e6 / total")
    ).drop("total")


def build_concordance(
    documents: DataFrame, resources: Resources, lemmas: Sequence[str], width: int = 5
) -> DataFrame:
    """Return each occurrence of ``lemmas``, in any inflection, with up to ``width`` context words on each side.

    The context can cross sentence boundaries but stays within the document.
    """

    def join_context(start_sql: str, length_sql: str) -> Column:
        pieces = expr(f"slice(context, {start_sql} + 1, {length_sql})")
        return concat_ws(
            " ", transform(pieces, lambda piece: strip_leading_space(piece))
        )

    words = explode_chunk_words(
        split_sentence_chunks(documents, resources, context=(width, width))
    )
    matches = tag_words(words, resources).filter(col("lemma").isin(*lemmas))
    return matches.withColumn("at", expr("context_start + piece_index")).select(
        "identifier",
        word_id().alias("word_id"),
        "word",
        "lemma",
        "upos",
        "start_char",
        join_context(f"greatest(at - {width}, 0)", f"least(at, {width})").alias(
            "left_context"
        ),
        join_context("at + 1", f"{width}").alias("right_context"),
    )


def find_collocations(docs: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Return lemma bigrams with their ``lift``: the observed count over the count expected under independence."""
    lemmas = expr(
        "transform(words, word -> if(word.upos = 'PUNCT', NULL, lower(word.lemma)))"
    )
    pairs = (
        explode_sentences(docs)
        .select("lang", lemmas.alias("lemmas"))
        .select("lang", inline(ngrams(col("lemmas"), "first_lemma", "second_lemma")))
        .dropna()
    )
    counts = materialize(
        pairs.groupBy(pairs.columns).agg(count("*").alias("n_pairs")), "pair-counts"
    )
    frequent_pairs = counts.filter(col("n_pairs") >= min_pairs)
    marginal_keys = {
        "n_first": ["lang", "first_lemma"],
        "n_second": ["lang", "second_lemma"],
        "n_all": ["lang"],
    }
    for count_col, keys in marginal_keys.items():
        marginals = (
            counts.groupBy(*keys)
            .agg(F.sum("n_pairs").alias(count_col))
            .filter(col(count_col) >= min_pairs)
        )
        frequent_pairs = lookup(
            frequent_pairs, marginals, keys, salt_by=["first_lemma", "second_lemma"]
        )
    lift = expr("double(n_pairs) * n_all / (double(n_first) * n_second)")
    return frequent_pairs.select(*counts.columns, lift.alias("lift"))


def count_noun_phrases(docs: DataFrame) -> DataFrame:
    """Count maximal adjective/noun sequences that have at least two words and at least one noun."""
    breaks_sql = """filter(
        sequence(-1, size(words)), index -> NOT coalesce(get(words, index).upos IN ('ADJ', 'NOUN'), false))"""
    runs_sql = """transform(
        filter(sequence(1, size(breaks) - 1), index -> breaks[index] - breaks[index - 1] > 2),
        index -> transform(sequence(breaks[index - 1] + 1, breaks[index] - 1), position -> words[position]))"""
    return (
        explode_sentences(docs)
        .withColumn("breaks", expr(breaks_sql))
        .selectExpr("doc_id", "lang", f"explode({runs_sql}) AS run")
        .filter("array_contains(run.upos, 'NOUN')")
        .groupBy("lang", expr("lower(concat_ws(' ', run.form)) AS phrase"))
        .agg(
            count("*").alias("n_mentions"),
            count_distinct("doc_id").alias("n_documents"),
        )
    )


def extract_account_keywords(tokens: DataFrame, limit: int = 10) -> DataFrame:
    """Return each account's top nouns and proper nouns by TF-IDF, treating each account as one document."""
    counts = materialize(
        tokens.filter(
            "upos IN ('NOUN', 'PROPN') AND account_id IS NOT NULL AND lemma IS NOT NULL"
        )
        .select("doc_id", "token_index", "account_id", lower("lemma").alias("lemma"))
        .distinct()
        .groupBy("account_id", "lemma")
        .agg(count("*").alias("n_words")),
        "account-lemmas",
    )
    total_accounts = counts.agg(count_distinct("account_id")).scalar()
    accounts_per_lemma = counts.groupBy("lemma").agg(count("*").alias("n_accounts"))
    scored = lookup(
        counts, accounts_per_lemma, ["lemma"], salt_by=["account_id"]
    ).withColumn("score", col("n_words") * log(total_accounts / col("n_accounts")))
    top_keywords = top_per_group(
        scored, ["account_id"], [F.round("score", 6).desc(), "lemma"], limit
    )
    return top_keywords.select(
        "account_id", "rank_num", "lemma", "n_words", "n_accounts", "score"
    )


def compute_document_profiles(tokens: DataFrame) -> DataFrame:
    """Compute each document's length, vocabulary size, lexical density and mean dependency distance."""

    def aggregate_profiles(blocks: DataFrame) -> DataFrame:
        is_word = expr("upos NOT IN ('PUNCT', 'SPACE')")
        dependency_distance = expr("nullif(abs(bigint(token_index) - head_index), 0)")
        first_token_unmarked = ~F.min("token_index").eqNullSafe(
            expr("min(token_index) FILTER (WHERE sent_start)")
        )
        return (
            flat.explode_blocks(blocks)
            .groupBy("doc_id")
            .agg(
                (count_if("sent_start") + first_token_unmarked.cast("int")).alias(
                    "n_sentences"
                ),
                count_if(is_word).alias("n_words"),
                count_distinct(when(is_word, lower("lemma"))).alias("n_lemmas"),
                avg(
                    when(is_word, col("upos").isin(*CONTENT_WORD_TAGS).cast("int"))
                ).alias("lexical_density"),
                avg(when(is_word, dependency_distance)).alias("mean_distance"),
            )
        )

    return flat.group_into_blocks(
        tokens, ["sent_start", "upos", "lemma", "head_index"]
    ).map(aggregate_profiles)
