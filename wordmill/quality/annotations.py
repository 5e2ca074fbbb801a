"""Quality checks for a single annotator: offset and tree validation, tag evaluation and review sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    length,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
)

from wordmill.functions.arrays import let
from wordmill.functions.keys import word_id
from wordmill.functions.text import paginate, slice_pages
from wordmill.operators import nested
from wordmill.operators.ranking import top_per_group
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize


def find_invalid_offsets(docs: DataFrame) -> DataFrame:
    """Return words whose offsets are ``missing``, are ``out_of_range`` or point to different text (``mismatch``)."""

    def check_sentences(body: Column) -> Column:
        def check_word(word: Column, index: Column) -> Column:
            start, end = word.start_char, word.end_char
            in_range = (start >= 0) & (end > start) & (end <= body.n_chars)
            return struct(
                (index + 1).alias("word_num"),
                word.form.alias("word"),
                (start.isNull() | end.isNull()).alias("missing"),
                when(in_range, slice_pages(body.pages, start, end)).alias("found_text"),
            )

        def find_invalid_words(words: Column) -> Column:
            return F.filter(
                transform(words, check_word),
                lambda word: ~word.found_text.eqNullSafe(word.word),
            )

        return transform("sentences", find_invalid_words)

    paged_body = struct(
        paginate(col("body")).alias("pages"), length("body").alias("n_chars")
    )
    problem = (
        when(col("missing"), "missing")
        .when(isnull("found_text"), "out_of_range")
        .otherwise("mismatch")
    )
    return (
        nested.with_identifier(docs)
        .select(
            "identifier",
            posexplode(let(paged_body, check_sentences)).alias("index", "faults"),
        )
        .selectExpr("identifier", "index + 1 AS sentence_num", "inline(faults)")
        .select(
            word_id().alias("word_id"), "word", problem.alias("problem"), "found_text"
        )
    )


def validate_trees(docs: DataFrame) -> DataFrame:
    """Return one row per sentence showing whether it forms a single dependency tree and, if not, why."""
    sentences = nested.explode_sentences(docs).withColumn(
        "n_words", size("words").cast("long")
    )
    return sentences.select(
        "doc_id",
        "sentence_num",
        "n_words",
        inline(array(nested.check_tree(col("words")))),
    )


def tag_scores(words: DataFrame) -> DataFrame:
    """Compute counts and F1 per language and tag from ``lang``, ``gold_upos`` and the predicted ``upos``."""
    confusion = words.groupBy("lang", "gold_upos", "upos").count()
    unpivot_expr = """inline(array(
        struct(gold_upos AS upos, count AS n_gold, 0L AS n_predicted, if(upos = gold_upos, count, 0L) AS n_correct),
        struct(upos AS upos, 0L AS n_gold, count AS n_predicted, 0L AS n_correct)))"""
    return (
        confusion.selectExpr("lang", unpivot_expr)
        .groupBy("lang", "upos")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_gold", "n_predicted", "n_correct")
            )
        )
        .withColumn("f1", expr("2 * n_correct / (n_gold + n_predicted)"))
    )


def sample_mentions(
    docs: DataFrame, per_type: int = 25, context_chars: int = 40
) -> DataFrame:
    """Return a deterministic sample of mentions with context, taking the smallest hashes per entity type.

    Sampling uses only the spans, so only the sampled rows are joined to the document text.
    """
    spans = docs.select("doc_id", inline("entities"))
    digest = sha2(concat_ws(":", "doc_id", "start_char"), 256)
    type_counts = spans.groupBy("entity_type").agg(count("*").alias("n_in_type"))
    sample = top_per_group(spans, ["entity_type"], [digest], per_type).join(
        type_counts, "entity_type"
    )
    sample_with_text = lookup(
        docs.select("doc_id", "body"),
        materialize(sample, "sample"),
        ["doc_id"],
        "inner",
        salt_by=["doc_id"],
    )
    left_length = f"least(start_char, {context_chars})"
    return nested.with_identifier(sample_with_text).selectExpr(
        "identifier",
        "substr(body, start_char + 1, end_char - start_char) AS text",
        "entity_type AS type",
        "bigint(start_char) AS start_char",
        "bigint(end_char) AS end_char",
        f"substr(body, start_char - {left_length} + 1, {left_length}) AS left_context",
        f"substr(body, least(end_char, length(body)) + 1, {context_chars}) AS right_context",
        "n_in_type",
    )
