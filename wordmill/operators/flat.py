"""Operators for flat annotator output: one row per token, with document-level indexes and head pointers.

Rows may be duplicated, missing or out of order, and document length is unbounded. Tokens are therefore
grouped into *blocks*: the distinct tokens of one document within one range of 65,536 indexes, as a sorted
array. This takes one shuffle, with map-side deduplication, and bounds each group to one block. Nearly every
document fits in a single block and is processed within one row. The few longer ones are processed block by
block and then combined with joins.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline_outer,
    lag,
    posexplode,
    sort_array,
    struct,
    when,
)

from wordmill.operators.nested import with_identifier
from wordmill.operators.segment import WINDOW_ROWS
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize

BLOCK_TOKENS_SETTING = "spark.wordmill.blockTokens"
DEFAULT_BLOCK_TOKENS = 65_536


@dataclass(frozen=True)
class TokenBlocks:
    """Rows of ``doc_id, block, tokens``: ``whole`` for single-block documents, ``split`` for any multi-block ones."""

    whole: DataFrame
    split: DataFrame | None

    def map(
        self,
        on_whole: Callable[[DataFrame], DataFrame],
        on_split: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Transform both DataFrames and union the results. ``on_split`` defaults to ``on_whole``."""
        result = on_whole(self.whole)
        return (
            result
            if self.split is None
            else result.unionByName((on_split or on_whole)(self.split))
        )


def group_into_blocks(
    tokens: DataFrame, fields: Sequence[str], largest: int | None = None
) -> TokenBlocks:
    """Group the distinct tokens' ``token_index`` and ``fields`` into blocks of at most ``largest`` tokens.

    Triggers one small job to detect long documents, which can mostly be answered from Parquet statistics.
    """
    block_size = int(
        tokens.sparkSession.conf.get(BLOCK_TOKENS_SETTING, str(DEFAULT_BLOCK_TOKENS))
    )
    block_size = min(block_size, largest or block_size)
    sorted_tokens = sort_array(
        collect_set(struct("token_index", *dict.fromkeys(fields)))
    ).alias("tokens")

    def group_by_document(df: DataFrame) -> DataFrame:
        return df.groupBy("doc_id").agg(expr("0L AS block"), sorted_tokens)

    outside_first_block = tokens.filter(
        f"token_index < 0 OR token_index >= {block_size}"
    ).select("doc_id")
    if outside_first_block.isEmpty():
        return TokenBlocks(group_by_document(tokens), None)
    long_doc_ids = materialize(outside_first_block.distinct(), "long-documents")
    short_doc_tokens = lookup(
        tokens, long_doc_ids, ["doc_id"], "left_anti", salt_by=["token_index"]
    )
    long_doc_tokens = lookup(
        tokens, long_doc_ids, ["doc_id"], "left_semi", salt_by=["token_index"]
    )
    split = long_doc_tokens.groupBy(
        "doc_id", expr(f"floor(token_index / {block_size}) AS block")
    ).agg(sorted_tokens)
    return TokenBlocks(
        group_by_document(short_doc_tokens), materialize(split, "token-blocks")
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per token."""
    return blocks.select("doc_id", "block", inline_outer("tokens"))


def head_slots() -> Column:
    """Return the array index of each token's head in a block's ``tokens``, or null if the head is not in the block.

    If no tokens are missing in between, the offset to the head equals the difference of the token indexes.
    Otherwise the lookup falls back to binary search.
    """
    expected_slot = (
        "try_cast(slot + bigint(token.head_index) - token.token_index AS int)"
    )
    probe = "low + shiftleft(1, bit)"
    binary_search = f"""aggregate(
        sequence(length(bin(size(tokens))) - 1, 0, -1),
        0,
        (low, bit) -> if(get(tokens, {probe}).token_index <= token.head_index, {probe}, low),
        low -> if(tokens[low].token_index = token.head_index, low, NULL))"""
    slot_matches = f"get(tokens, {expected_slot}).token_index = token.head_index"
    return expr(
        f"transform(tokens, (token, slot) -> if({slot_matches}, {expected_slot}, {binary_search}))"
    )


def number_tokens(tokens: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one word row per distinct token, numbered consecutively and including the extra ``fields``."""
    blocks = group_into_blocks(tokens, ["sent_start", "form", "start_char", *fields])
    return blocks.map(
        lambda whole: _explode_word_rows(_with_initial_offsets(whole)),
        lambda split: _explode_word_rows(_with_block_offsets(split)),
    )


def resolve_heads(tokens: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return one dependency arc per distinct token, keeping ``fields`` for both the word and its head.

    ``head_num`` is 0 if the head is missing or in another sentence; in the latter case ``head`` is still populated.
    """
    head_fields = ["lemma", "start_char", *fields]

    def resolve_within_blocks(blocks: DataFrame) -> DataFrame:
        heads = expr("transform(head_slots, slot -> get(tokens, slot))")
        words = _explode_word_rows(
            blocks.withColumn("head_slots", head_slots()),
            head_slot=col("head_slots"),
            head=heads,
        )
        in_sentence = (
            "head_slot >= sentence.first_slot AND head_slot < sentence.next_slot"
        )
        head = struct(
            expr("head.form AS word"),
            *(col(f"head.{field}") for field in head_fields),
            expr("bigint(head.start_char) + length(head.form) AS end_char"),
        )
        head_num = expr(f"if({in_sentence}, word_num + head_slot - slot, 0)")
        return words.withColumns(
            {"relation": col("deprel"), "head_num": head_num, "head": head}
        )

    def resolve_across_blocks(split: DataFrame) -> DataFrame:
        block_arcs = materialize(
            resolve_within_blocks(_with_block_offsets(split)), "block-arcs"
        )
        heads = block_arcs.select(
            "doc_id",
            col("token_index").alias("head_index"),
            struct("sentence_num", "word_num").alias("head_place"),
            struct("word", *head_fields, "end_char").alias("head"),
        )
        unresolved = block_arcs.filter("head_slot IS NULL").drop("head")
        referenced_heads = heads.join(
            unresolved.select("doc_id", "head_index").distinct(),
            ["doc_id", "head_index"],
            "left_semi",
        )
        joined = lookup(
            unresolved,
            referenced_heads,
            ["doc_id", "head_index"],
            salt_by=["token_index"],
        )
        head_num = expr(
            "if(head_place.sentence_num = sentence_num, head_place.word_num, 0)"
        )
        return block_arcs.filter("head_slot IS NOT NULL").unionByName(
            joined.withColumn("head_num", head_num).drop("head_place")
        )

    blocks = group_into_blocks(
        tokens, ["sent_start", "form", "head_index", "deprel", *head_fields]
    )
    return blocks.map(
        lambda whole: resolve_within_blocks(_with_initial_offsets(whole)),
        resolve_across_blocks,
    )


def _with_initial_offsets(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("*", "1L AS first_sentence", "0L AS words_before")


def _with_block_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's starting sentence number and the count of that sentence's words in earlier blocks."""
    ordered_window = Window.partitionBy("doc_id").orderBy("block")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    inner_starts = "filter(sequence(0, size(tokens) - 1), slot -> slot > 0 AND tokens[slot].sent_start)"
    block_stats = blocks.selectExpr(
        "doc_id",
        "block",
        "size(tokens) AS n_tokens",
        "tokens[0].sent_start IS TRUE AS marked",
        f"size({inner_starts}) AS n_inner_starts",
        f"array_max({inner_starts}) AS last_inner_start",
    )
    token_offsets = block_stats.withColumn(
        "tokens_before", F.sum("n_tokens").over(running_window) - col("n_tokens")
    )
    starts_sentence = expr("marked OR tokens_before = 0")
    last_start = col("tokens_before") + coalesce(
        "last_inner_start", when(starts_sentence, 0)
    )
    n_starts = F.sum(col("n_inner_starts") + starts_sentence.cast("int")).over(
        running_window
    )
    block_offsets = token_offsets.select(
        "doc_id",
        "block",
        (n_starts - col("n_inner_starts")).alias("first_sentence"),
        when(starts_sentence, 0)
        .otherwise(col("tokens_before") - F.max(last_start).over(preceding_window))
        .alias("words_before"),
    )
    return blocks.join(block_offsets, ["doc_id", "block"])


def _explode_word_rows(blocks: DataFrame, **extra_arrays: Column) -> DataFrame:
    """Explode and number ``tokens``, along with any ``extra_arrays``, which have one element per token."""
    boundaries = "filter(sequence(0, size(tokens)), slot -> slot IN (0, size(tokens)) OR get(tokens, slot).sent_start)"
    token_sentences = expr(
        """flatten(transform(slice(borders, 2, size(borders)), (next_slot, index) -> array_repeat(
            struct(index AS index, borders[index] AS first_slot, next_slot AS next_slot),
            next_slot - borders[index])))"""
    )
    arrays = {"token": col("tokens"), "sentence": token_sentences, **extra_arrays}
    zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    exploded = (
        with_identifier(blocks)
        .withColumn("borders", expr(boundaries))
        .select(
            "doc_id",
            "identifier",
            "first_sentence",
            "words_before",
            posexplode(zipped).alias("slot", "item"),
        )
    )
    return exploded.selectExpr(
        "doc_id",
        "identifier",
        "first_sentence + item.sentence.index AS sentence_num",
        "slot - item.sentence.first_slot + 1 + if(item.sentence.index = 0, words_before, 0) AS word_num",
        "item.token.*",
        "bigint(item.token.start_char) + length(item.token.form) AS end_char",
        *(
            ["slot", "item.sentence", *(f"item.{name}" for name in extra_arrays)]
            if extra_arrays
            else []
        ),
    ).withColumnRenamed("form", "word")


def assemble_mentions(tokens: DataFrame) -> DataFrame:
    """Return one mention per span of B and I tags with the same type and consecutive indexes; B always starts a span.

    The text concatenates the token forms, with one space wherever there is a character gap between tokens.
    """

    def merge_within_blocks(blocks: DataFrame) -> DataFrame:
        parts = explode_blocks(blocks).selectExpr(
            "doc_id",
            "block",
            "entity_type AS type",
            "entity_iob = 'I' AS continues",
            "bigint(token_index) AS first_index",
            "bigint(token_index) AS last_index",
            "form AS text",
            "bigint(start_char) AS start_char",
            "bigint(start_char) + length(form) AS end_char",
        )
        return _merge_parts(parts, "doc_id", "block")

    def merge_across_blocks(split: DataFrame) -> DataFrame:
        window = Window.partitionBy("doc_id", "block")
        is_outermost = col("first_index").isin(
            F.min("first_index").over(window), F.max("first_index").over(window)
        )
        parts = merge_within_blocks(split).withColumn("outermost", is_outermost)
        inner_parts = parts.filter("NOT outermost").drop("block", "outermost")
        return inner_parts.unionByName(
            _merge_parts(parts.filter("outermost"), "doc_id")
        )

    entity_tokens = tokens.filter("entity_iob IN ('B', 'I')")
    blocks = group_into_blocks(
        entity_tokens,
        ["entity_iob", "entity_type", "form", "start_char"],
        largest=WINDOW_ROWS,
    )
    return with_identifier(
        blocks.map(
            lambda whole: merge_within_blocks(whole).drop("block"), merge_across_blocks
        )
    )


def _merge_parts(parts: DataFrame, *partition_keys: str) -> DataFrame:
    """Merge adjacent parts of a mention. The result has the same structure, so it can be merged again."""
    ordered_window = Window.partitionBy(*partition_keys).orderBy("first_index")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    extends_previous = (
        "continues AND previous.last_index = first_index - 1 AND previous.type <=> type"
    )
    runs = parts.withColumn(
        "previous", lag(struct("type", "last_index", "end_char")).over(ordered_window)
    ).withColumns(
        {
            "run": F.max(expr(f"if({extends_previous}, NULL, first_index)")).over(
                running_window
            ),
            "text": expr(
                f"if({extends_previous} AND start_char > previous.end_char, ' ', '') || text"
            ),
        }
    )
    part = struct("last_index", "continues", "text", "start_char", "end_char")
    merged = runs.groupBy(*partition_keys, "run", "type").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    return merged.selectExpr(
        *partition_keys,
        "type",
        "parts[0].continues AS continues",
        "run AS first_index",
        "element_at(parts, -1).last_index AS last_index",
        "concat_ws('', parts.text) AS text",
        "parts[0].start_char AS start_char",
        "element_at(parts, -1).end_char AS end_char",
    )
