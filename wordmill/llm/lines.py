"""Template-based line deduplication across documents, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    element_at,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wordmill.llm.columns import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from wordmill.runtime.joins import broadcast_if_small, lookup, repartition_if_small
from wordmill.runtime.storage import materialize

WILDCARD = "<*>"

# Tokens containing one of these markers (numbers, dates, addresses, URLs) are masked before template extraction.
_VARIABLE_MARK = "(?:[0-9@]|://)"
_VARIABLE_TOKEN = f"(?<!{NON_WHITESPACE_PATTERN})(?={NON_WHITESPACE_PATTERN}*?{_VARIABLE_MARK}){NON_WHITESPACE_PATTERN}++"


def drop_recurring_lines(
    docs: DataFrame,
    *,
    min_documents: int = 5,
    depth: int = 2,
    similarity: float = 0.6,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines from the text column whose template occurs in at least ``min_documents`` documents.

    Adds ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based indices of the removed lines). With
    ``keep_first``, each template's lines are retained in the document with the smallest id, so heavily duplicated
    text is not removed from the corpus entirely.

    Templates are mined with a fixed-depth parse tree, based on Drain (He et al., 2017). Tokens containing a digit,
    ``@`` or ``://`` are masked. Each line is then assigned to a leaf by its token count and first ``depth`` tokens.
    The remaining tokens are compared by position, regardless of line length. If at least a ``similarity`` fraction
    of them are frequent at their position in the leaf, the most frequent tokens making up that fraction form the
    template; all others are treated as variables, even if frequent. Document counts replace Drain's incremental
    updates, so the result is independent of input order and no leaf is collected into a single task. Identical
    masked lines are compared once, and tokens are shuffled as 64-bit hashes.

    Text is split on line feeds. Blank lines are always retained, and fully masked lines are compared unmasked.
    Null text stays null and has zero lines; text with every line removed becomes empty. Documents are counted by
    id, so duplicate rows count once and get the same result. Rows with a null id are left unchanged and are not
    counted. Empty input returns no rows.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), col(text_column).alias("text")).filter(
        "key.id IS NOT NULL"
    )
    lines = materialize(_parse(repartition_if_small(texts, "key"), depth), "lines")
    distinct_lines = materialize(
        _count_distinct_lines(lines, min_documents), "wordings"
    )
    templates = materialize(
        _extract_templates(
            repartition_if_small(distinct_lines, "wording"),
            depth,
            min_documents,
            similarity,
        ),
        "templates",
    )
    lines = lines.select("id", "digest", "number", "wording")
    lines = lookup(lines, templates, ["wording"], "inner", salt_by=["id", "number"])
    lines = materialize(lines.drop("wording"), "matched")

    template_stats = lines.select("template", "id").distinct().groupBy("template")
    template_stats = template_stats.agg(
        count("*").alias("n_documents"), F.min("id").alias("first_id")
    )
    recurring = materialize(
        template_stats.filter(col("n_documents") >= min_documents).drop("n_documents"),
        "recurring",
    )
    dropped = lookup(lines, recurring, ["template"], "inner", salt_by=["id", "number"])
    if keep_first:
        dropped = dropped.filter("id > first_id")
    dropped = dropped.groupBy("id", "digest").agg(
        sort_array(collect_set("number")).alias("dropped")
    )
    dropped = materialize(
        dropped.select(struct("id", "digest").alias("key"), "dropped"), "dropped"
    )

    text = col("row")[text_column]
    rows = wrap_rows(docs, key=key).join(broadcast_if_small(dropped), "key", "left")
    return unwrap_rows(
        rows.withColumn("lines", split(text, "\n")),
        **{
            text_column: when(col("dropped").isNull(), text).otherwise(
                _remove_lines(col("lines"), col("dropped"))
            )
        },
        n_lines=coalesce(array_size("lines"), lit(0)),
        dropped_lines=coalesce("dropped", array()),
    )


def _parse(texts: DataFrame, depth: int) -> DataFrame:
    """Return a row per non-blank line: ``id, digest, number, leaf``, ``masked`` text and its hash (``wording``)."""
    line, tokens = col("line"), col("tokens")
    lines = texts.select(
        "key.*", posexplode(split("text", "\n")).alias("number", "line")
    )
    masked = when(
        line.rlike(_VARIABLE_MARK), regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    )
    lines = lines.filter(line.rlike(NON_WHITESPACE_PATTERN)).withColumn(
        "masked", masked
    )
    has_constant = replace("masked", lit(WILDCARD)).rlike(NON_WHITESPACE_PATTERN)
    comparison_text = when(has_constant, col("masked")).otherwise(line)
    lines = lines.withColumn(
        "tokens", array_remove(split(comparison_text, f"{WHITESPACE_PATTERN}+"), "")
    )

    leaf = xxhash64(size(tokens), F.slice(tokens, 1, depth))
    lines = lines.select(
        "id",
        "digest",
        "number",
        leaf.alias("leaf"),
        concat_ws(" ", tokens).alias("masked"),
    )
    return lines.withColumn("wording", xxhash64("masked"))


def _count_distinct_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return distinct lines with their ``n_documents``, skipping leaves too small to contain a frequent token."""
    leaves = materialize(
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= min_documents)
        .select("leaf"),
        "leaves",
    )
    lines = lookup(lines, leaves, ["leaf"], "inner", salt_by=["id", "number"])
    counts = lines.groupBy("wording").agg(count_distinct("id").alias("n_documents"))
    return lines.select("wording", "leaf", "masked").distinct().join(counts, "wording")


def _extract_templates(
    distinct_lines: DataFrame, depth: int, min_documents: int, similarity: float
) -> DataFrame:
    """Map each line hash (``wording``) to a ``template``, for lines that meet ``similarity`` within their leaf."""
    n_fields = greatest(size("tokens") - depth, lit(1))
    distinct_lines = distinct_lines.withColumn("tokens", split("masked", " "))
    distinct_lines = distinct_lines.withColumn(
        "n_needed", ceil(n_fields * similarity).cast("int")
    )
    # A line with no tokens after the prefix produces a single empty field.
    suffix_tokens = posexplode_outer(F.slice("tokens", depth + 1, n_fields)).alias(
        "place", "token"
    )
    fields = distinct_lines.select(
        "wording", "leaf", "n_documents", "n_needed", suffix_tokens
    )
    fields = fields.select(
        "wording",
        "n_documents",
        "n_needed",
        xxhash64("leaf", "place", "token").alias("field"),
    )
    counts = fields.groupBy("field").agg(F.sum("n_documents").alias("count"))
    frequent_fields = materialize(
        counts.filter(col("count") >= min_documents), "fields"
    )
    matched_lines = (
        lookup(fields, frequent_fields, ["field"], "inner", salt_by=["wording"])
        .groupBy("wording", "n_needed")
        .agg(
            sort_array(collect_list(struct("count", "field")), asc=False).alias(
                "common"
            )
        )
        .filter(size("common") >= col("n_needed"))
    )
    # Lines differing only in tokens below the cutoff share a template, so frequent variable values cannot split it.
    frequency_cutoff = element_at("common", greatest("n_needed", lit(1)))["count"]
    constants = F.filter("common", lambda field: field["count"] >= frequency_cutoff)
    return matched_lines.select(
        "wording", xxhash64(constants["field"]).alias("template")
    )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    return array_join(transform(retained_indices, lambda index: lines[index]), "\n")
