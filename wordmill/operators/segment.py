"""Split documents into numbered sentences and words with character offsets.

Offsets and numbers are running totals, and a window over every word would sort the whole corpus at word
level. Texts are therefore first split into *chunks* (the ``stretch`` column): short runs of words that cannot
contain a sentence boundary. Windows run over chunks, about a tenth as many rows, which are then exploded into words
in generated code. A window never spans more than one *block* of a document. Nearly every document is a single
block; for longer ones, each block's carryover from the preceding blocks is computed within the document's row.
"""

from collections.abc import Callable
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    isnotnull,
    last,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)

from wordmill.functions.arrays import chunk_array, let, scan_left
from wordmill.functions.text import (
    SPACE,
    WORD_PATTERN,
    split_pieces,
    strip_leading_space,
)
from wordmill.runtime.joins import (
    broadcast_if_small,
    lookup,
    lookup_words,
    partition_by,
)
from wordmill.runtime.storage import materialize
from wordmill.sources.resources import Resources

BLOCK_CHUNKS_SETTING = "spark.wordmill.blockStretches"
# Above 4,096 rows a window needs managed memory, which a downstream sort in the same task may hold and not release.
WINDOW_ROWS = 4000

# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
END_MARKS = ".!?"
CLOSERS = '"”»)'

# A chunk ends before a line feed and before whitespace that follows an end mark or closer. Its last token
# slot is reserved for an attached period, so an abbreviation is never split from its period.
_MAX_CHUNK_WORDS = 16
_INNER_GAP = rf"(?<![{END_MARKS}{CLOSERS}])[\t\x0b-\r\p{{Z}}]++"
_CHUNK_PATTERN = rf"\G{SPACE}*+{WORD_PATTERN}(?:(?:{_INNER_GAP})?+{WORD_PATTERN}){{0,{_MAX_CHUNK_WORDS - 2}}}+\.?+"

_NO_TOTALS = {
    "chars": "0L",
    "tokens": "0L",
    "sentences": "0L",
    "sentence_start": "0L",
    "after_end": "false",
}


def _text_order_window() -> WindowSpec:
    return Window.partitionBy("doc_key", "block").orderBy("stretch_num")


def _so_far() -> WindowSpec:
    return _text_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _preceding_rows_window() -> WindowSpec:
    return _text_order_window().rowsBetween(Window.unboundedPreceding, -1)


def _mark_index(stretch: Column, pieces: Column) -> Column:
    """Return the index of the chunk's last piece, ignoring attached closing quotes and brackets."""
    return F.size(pieces) - (length(stretch) - length(rtrim(stretch, lit(CLOSERS)))) - 1


def _form_before_period(pieces: Column, mark_index: Column) -> Column:
    return when(
        get(pieces, mark_index) == ".",
        lower(strip_leading_space(get(pieces, mark_index - 1))),
    )


def _ends_sentence(stretch: Column, mark: Column, is_abbreviation: Column) -> Column:
    """Check whether the chunk ends with an end mark other than an abbreviation's period.

    Returns null if the chunk contains only attached closers, in which case the previous chunk's result applies.
    """
    ends_sentence = strip_leading_space(mark).isin(*END_MARKS) & ~is_abbreviation
    return when(mark.isNotNull(), ends_sentence).when(
        rtrim(stretch, lit(CLOSERS)) != "", False
    )


def _opens_sentence(
    first_piece: Column, tokens_before: Column, after_end: Column
) -> Column:
    return (
        (tokens_before == 0)
        | first_piece.contains("\n")
        | (after_end & first_piece.rlike(rf"\A{SPACE}"))
    )


def _accumulate_totals(
    totals: Column, stretch: Column, pieces: Column, **changed: Column
) -> Column:
    """Add one chunk to the running totals."""
    changed |= {
        "chars": totals.chars + length(stretch),
        "tokens": totals.tokens + F.size(pieces),
    }
    return struct(*(changed.get(name, totals[name]).alias(name) for name in _NO_TOTALS))


def _accumulate_sentence_totals(
    totals: Column, stretch: Column, pieces: Column
) -> Column:
    def update_totals(boundary: Column) -> Column:
        form = _form_before_period(pieces, boundary.mark_index)
        is_abbreviation = array_contains("abbreviations", form).eqNullSafe(True)
        has_ending = _ends_sentence(
            stretch, get(pieces, boundary.mark_index), is_abbreviation
        )
        return _accumulate_totals(
            totals,
            stretch,
            pieces,
            sentences=when(boundary.opens, totals.sentences + 1).otherwise(
                totals.sentences
            ),
            sentence_start=when(boundary.opens, totals.tokens).otherwise(
                totals.sentence_start
            ),
            after_end=coalesce(has_ending, totals.after_end),
        )

    opens_sentence = _opens_sentence(pieces[0], totals.tokens, totals.after_end)
    return let(
        struct(
            _mark_index(stretch, pieces).alias("mark_index"),
            opens_sentence.alias("opens"),
        ),
        update_totals,
    )


def _block_size(documents: DataFrame) -> int:
    return int(documents.sparkSession.conf.get(BLOCK_CHUNKS_SETTING, str(WINDOW_ROWS)))


@cache
def _compute_block_carryover(
    count_in: Callable[..., Column], size: int, context: tuple[int, int] | None
) -> Column:
    """Return the carryover state for each block of the ``stretches`` column, or null if there is only one block.

    Cached because the expression is slow to build and streaming queries need it for every micro-batch.
    """
    chunks = col("stretches")

    def add_chunk(totals: Column, stretch: Column) -> Column:
        return let(
            split_pieces(stretch), lambda pieces: count_in(totals, stretch, pieces)
        )

    def with_block_context(totals: Column, block: Column) -> Column:
        def get_pieces(start: Column, count: int) -> Column:
            return split_pieces(
                concat_ws(
                    "",
                    lit(""),
                    *(get(chunks, start + offset) for offset in range(count)),
                )
            )

        n_before, n_after = context
        preceding = get_pieces(block * size - n_before, n_before)
        following = get_pieces((block + 1) * size, n_after)
        return totals.withField("earlier", preceding).withField("later", following)

    initial = struct(*(expr(zero).alias(name) for name, zero in _NO_TOTALS.items()))
    carryover = scan_left(
        chunk_array(chunks, size),
        initial,
        lambda acc, block: aggregate(block, acc, add_chunk),
    )
    return when(
        F.size(chunks) > size,
        transform(carryover, with_block_context) if context else carryover,
    )


def _cut(
    documents: DataFrame,
    count_in: Callable[..., Column],
    keep_empty: bool,
    context: tuple[int, int] | None,
) -> DataFrame:
    """Return one row per chunk with ``pieces``, ``block`` and, for long documents, the carryover in ``inherited``."""
    size = _block_size(documents)
    chunks = (
        documents.withColumn(
            "stretches", regexp_extract_all("text", lit(_CHUNK_PATTERN), 0)
        )
        .withColumn("inherited", _compute_block_carryover(count_in, size, context))
        .select("*", posexplode_outer("stretches").alias("stretch_num", "stretch"))
        .drop("text", "stretches")
        .withColumn("block", expr(f"int(stretch_num div {size})"))
        .withColumns(
            {
                "inherited": get("inherited", "block"),
                "pieces": split_pieces(col("stretch")),
            }
        )
    )
    return chunks if keep_empty else chunks.filter("stretch IS NOT NULL")


def _get_carryover(name: str) -> Column:
    return coalesce(col(f"inherited.{name}"), lit(0))


def _totals_before() -> dict[str, Column]:
    sizes = {"chars": length("stretch"), "tokens": F.size("pieces")}
    block_totals = {
        name: coalesce(F.sum(size).over(_preceding_rows_window()), lit(0))
        for name, size in sizes.items()
    }
    return {
        f"{name}_before": _get_carryover(name) + total
        for name, total in block_totals.items()
    }


def split_chunks(
    documents: DataFrame, context: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per chunk, preserving the document's other columns.

    ``pieces`` holds the chunk's words with their leading whitespace. ``chars_before`` and ``tokens_before`` count from
    the start of the document. If ``context=(before, after)`` is given, the ``context`` column holds the chunk's pieces
    plus up to that many preceding and following pieces, and ``context_start`` is the index of its own first piece.
    """
    chunks = _cut(
        partition_by(documents, "doc_key"),
        _accumulate_totals,
        keep_empty=False,
        context=context,
    )
    return _with_context(chunks.withColumns(_totals_before()), context)


def split_sentence_chunks(
    documents: DataFrame,
    resources: Resources,
    keep_empty: bool = False,
    context: tuple[int, int] | None = None,
) -> DataFrame:
    """Like :func:`split_chunks`, adding ``sentence_num`` and ``words_before``, the word offset within the sentence.

    ``Dr. Lee left. Why?`` has the chunks ``Dr.`` and `` Lee left.`` in sentence 1, and `` Why?`` in sentence 2.
    """
    abbreviations = resources.cues("abbreviation", "kind")
    with_abbreviations = _with_abbreviation_lists(
        partition_by(documents, "doc_key"), abbreviations
    )
    raw_chunks = _cut(
        with_abbreviations, _accumulate_sentence_totals, keep_empty, context
    ).drop("abbreviations")

    chunk = col("stretch")
    pieces = col("pieces")
    mark_index = col("mark_index")
    with_marks = raw_chunks.withColumn("mark_index", _mark_index(chunk, pieces))
    with_marks = with_marks.withColumn("form", _form_before_period(pieces, mark_index))
    chunks = lookup_words(with_marks, abbreviations, ["lang", "form"]).withColumn(
        "has_ending", _ends_sentence(chunk, get(pieces, mark_index), isnotnull("kind"))
    )

    after_end = coalesce(
        last("has_ending", ignorenulls=True).over(_preceding_rows_window()),
        "inherited.after_end",
    )
    with_offsets = chunks.withColumns({**_totals_before(), "after_end": after_end})
    start = when(
        _opens_sentence(pieces[0], col("tokens_before"), col("after_end")),
        col("tokens_before"),
    )
    sentence_start = coalesce(F.max(start).over(_so_far()), "inherited.sentence_start")
    numbered = with_offsets.withColumns(
        {
            "sentence_num": _get_carryover("sentences")
            + F.count(start).over(_so_far()),
            "words_before": col("tokens_before") - sentence_start,
        }
    )
    return _with_context(
        numbered.drop("mark_index", "form", "kind", "has_ending", "after_end"), context
    )


def _with_abbreviation_lists(
    documents: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    """Join the per-language ``abbreviations`` list onto documents that could span multiple blocks."""
    by_lang = abbreviations.groupBy(col("lang").alias("asked")).agg(
        collect_list("form").alias("abbreviations")
    )
    join_key = when(octet_length("text") > _block_size(documents), col("lang"))
    return lookup(
        documents.withColumn("asked", join_key), by_lang, ["asked"], salt_by=["doc_key"]
    ).drop("asked")


def _with_context(chunks: DataFrame, context: tuple[int, int] | None) -> DataFrame:
    if context is None:
        return chunks.drop("block", "inherited")
    (n_before, n_after), empty_array = context, array().cast("array<string>")

    def collect_pieces(start: int, end: int) -> Column:
        if start > end:
            return empty_array
        return flatten(
            collect_list("pieces").over(_text_order_window().rowsBetween(start, end))
        )

    with_neighbours = chunks.withColumns(
        {
            "earlier": concat(
                coalesce("inherited.earlier", empty_array),
                collect_pieces(-n_before, -1),
            ),
            "later": concat(
                collect_pieces(1, n_after), coalesce("inherited.later", empty_array)
            ),
        }
    )
    n_earlier = least(F.size("earlier"), lit(n_before))
    earlier = F.slice("earlier", F.size("earlier") - n_earlier + 1, n_earlier)
    columns = {
        "context": concat(earlier, col("pieces"), F.slice("later", 1, n_after)),
        "context_start": n_earlier,
    }
    return with_neighbours.withColumns(columns).drop(
        "earlier", "later", "block", "inherited"
    )


def explode_chunk_words(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per word. ``piece`` is the word at ``piece_index`` with its leading whitespace."""
    return explode_chunk_tokens(chunks).withColumns(
        {
            "word_num": expr("words_before + piece_index + 1"),
            "opens_sentence": expr("words_before + piece_index = 0"),
        }
    )


def explode_chunk_tokens(chunks: DataFrame) -> DataFrame:
    """Like :func:`explode_chunk_words`, but for chunks without sentence numbering."""
    # Unroll the cumulative lengths, because a lambda would fall back from codegen to interpreted evaluation.
    lengths = [f"length(get(pieces, {index}))" for index in range(_MAX_CHUNK_WORDS)]
    ends = ", ".join(accumulate(lengths, "{} + {}".format))
    pieces = chunks.selectExpr("*", f"array({ends}) AS ends").selectExpr(
        "*", "posexplode_outer(pieces) AS (piece_index, piece)"
    )
    tokens = pieces.withColumns(
        {
            "token_num": expr("tokens_before + piece_index + 1"),
            "word": strip_leading_space(col("piece")),
            "end_char": expr("chars_before + ends[piece_index]"),
        }
    )
    with_offsets = tokens.withColumn("start_char", expr("end_char - length(word)"))
    return with_offsets.drop(
        "stretch_num", "stretch", "pieces", "ends", "chars_before", "tokens_before"
    )


def tokenize(documents: DataFrame) -> DataFrame:
    """Return one row per word or punctuation mark, with ``token_num`` and offsets but no sentence numbering."""
    return explode_chunk_tokens(split_chunks(documents)).drop("piece_index")


def segment_words(
    documents: DataFrame, resources: Resources, keep_empty: bool = False
) -> DataFrame:
    """Return one row per word or punctuation mark, numbered within its sentence.

    With ``keep_empty``, a document without words produces one row with a null word.
    """
    return explode_chunk_words(
        split_sentence_chunks(documents, resources, keep_empty)
    ).drop("piece_index", "words_before")


def split_sentences(documents: DataFrame, resources: Resources) -> DataFrame:
    """Return one row per sentence: ``sentence_num, n_words, start_char, end_char, sentence_text``.

    A sentence starts at a document's first word, after a line feed, and after whitespace that follows an
    end mark and its closers, unless that mark is a period attached to an abbreviation of the language.
    """
    sorted_chunks = sort_array(collect_list(struct("stretch_num", "stretch")))
    sentences = (
        split_sentence_chunks(documents, resources)
        .groupBy("doc_key", "sentence_num", "identifier", "lang")
        .agg(
            expr("sum(size(pieces)) AS n_words"),
            expr("max(chars_before + length(stretch)) AS end_char"),
            strip_leading_space(concat_ws("", sorted_chunks.stretch)).alias(
                "sentence_text"
            ),
        )
    )
    return sentences.withColumn("start_char", expr("end_char - length(sentence_text)"))


def number_sentences(tokens: DataFrame) -> DataFrame:
    """Assign ``sentence_num`` and ``word_num`` to materialized tokens from ``opens_sentence``, block by block.

    Tokens are shuffled once by ``doc_key``; all downstream windows over their sentences reuse that partitioning.
    """
    start = when(col("opens_sentence"), col("token_num"))
    keys = ["doc_key", "block"]
    with_blocks = tokens.withColumn(
        "block", expr(f"(token_num - 1) div {_block_size(tokens)}")
    )
    blocks = with_blocks.groupBy(*keys).agg(
        F.count(start).alias("sentences"), F.max(start).alias("sentence_start")
    )
    preceding_blocks = (
        Window.partitionBy("doc_key")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = struct(
        F.sum("sentences").over(preceding_blocks).alias("sentences"),
        F.max("sentence_start").over(preceding_blocks).alias("sentence_start"),
    )
    block_carryover = materialize(
        blocks.select(*keys, carryover.alias("inherited")).filter("block > 0"), "blocks"
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("token_num")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbering_cols = {
        "sentence_num": _get_carryover("sentences") + F.count(start).over(window),
        "word_num": col("token_num")
        - coalesce(F.max(start).over(window), "inherited.sentence_start")
        + 1,
    }
    partitioned = partition_by(
        with_blocks.join(broadcast_if_small(block_carryover), keys, "left"), "doc_key"
    )
    return partitioned.withColumns(numbering_cols).drop("block", "inherited")


def number_words(words: DataFrame, *order_by: str) -> DataFrame:
    """Assign a 1-based ``word_num`` within each sentence, ordered by the given columns."""
    sentence_window = Window.partitionBy("doc_key", "sentence_num").orderBy(*order_by)
    return words.withColumn("word_num", row_number().over(sentence_window).cast("long"))


def expand_contractions(words: DataFrame, resources: Resources) -> DataFrame:
    """Expand contractions and renumber. The resulting words share the original offsets and have ``expanded`` set."""
    contractions = resources.cues("contraction", "expansion")
    matched = lookup_words(
        words.withColumn("form", lower("word")), contractions, ["lang", "form"]
    )
    parts = matched.select(
        "*", posexplode_outer("expansion").alias("part_index", "part")
    ).withColumns(
        {
            "word": expr("coalesce(part, word)"),
            "expanded": expr("part IS NOT NULL"),
            "opens_sentence": expr("opens_sentence AND coalesce(part_index, 0) = 0"),
        }
    )
    return number_words(parts, "token_num", "part_index").drop(
        "form", "expansion", "part_index", "part"
    )
