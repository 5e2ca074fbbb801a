"""Array expressions for per-document and per-sentence operations that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression inside a lambda for every element, which makes array operations quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Evaluate ``value`` once per row by preventing Spark from inlining it into downstream filters."""
    return explode(array(value))


def _split_at(items: Column, starts: Column) -> Column:
    # Avoid ``slice``: inside a lambda, it copies the whole array on each call.
    def get_segment(offsets: Column, start: Column, index: Column) -> Column:
        end = coalesce(get(offsets, index + 1), F.size(items))
        return transform(sequence(start, end - 1), lambda i: get(items, i))

    return let(
        starts,
        lambda offsets: transform(
            offsets, lambda start, index: get_segment(offsets, start, index)
        ),
    )


def chunk_array(items: Column, size: int = _CHUNK_SIZE) -> Column:
    """Split an array into chunks of ``size`` elements. The last chunk may be shorter."""
    starts = sequence(lit(0), F.size(items) - 1, lit(size))
    return when(F.size(items) <= size, array(items)).otherwise(_split_at(items, starts))


def group_by_field(structs: Column, field: str) -> Column:
    """Sort an array of structs and group it into one array per value of ``field``, which must be the first field."""

    def split_groups(sorted_structs: Column) -> Column:
        def get_group_start(item: Column, index: Column) -> Column:
            return when(
                ~item[field].eqNullSafe(get(sorted_structs, index - 1)[field]), index
            )

        return _split_at(
            sorted_structs, array_compact(transform(sorted_structs, get_group_start))
        )

    return let(sort_array(structs), split_groups)


def ngrams(items: Column, *names: str) -> Column:
    """Return the n-grams of length ``len(names)`` as structs with the given field names."""
    n_ngrams = greatest(F.size(items) - (len(names) - 1), lit(0))
    return arrays_zip(
        *(
            F.slice(items, start, n_ngrams).alias(name)
            for start, name in enumerate(names, 1)
        )
    )


def map_with_touching_spans(
    items: Column, other_spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each item and the ``other_spans`` that overlap or are adjacent to it.

    Both arrays hold structs with ``start_char`` and ``end_char``. ``other_spans`` is prefiltered per chunk
    of items to avoid comparing every sentence with every mention in a long document.
    """

    def filter_touching(spans: Column, span: Column) -> Column:
        return F.filter(
            spans,
            lambda other: (other.start_char <= span.end_char)
            & (other.end_char >= span.start_char),
        )

    def map_chunk(chunk: Column, spans: Column) -> Column:
        chunk_bounds = struct(
            array_min(chunk.start_char).alias("start_char"),
            array_max(chunk.end_char).alias("end_char"),
        )
        candidates = let(chunk_bounds, lambda span: filter_touching(spans, span))
        return let(
            candidates,
            lambda bound: transform(
                chunk, lambda item: func(item, filter_touching(bound, item))
            ),
        )

    chunks = let(items, lambda bound: chunk_array(bound))
    return let(
        other_spans,
        lambda spans: flatten(transform(chunks, lambda chunk: map_chunk(chunk, spans))),
    )


def drop_overlaps(spans: Column) -> Column:
    """Scan spans in array order, dropping any that starts before the end of the last retained span.

    Spark copies the accumulator at every step of a fold, so it holds only end offsets. These are
    computed across chunks first and then within each chunk.
    """

    def update_end(last_end: Column, span: Column) -> Column:
        return when(span.start_char >= last_end, span.end_char).otherwise(last_end)

    def filter_chunk(chunk: Column, last_end: Column) -> Column:
        ends = scan_left(chunk, last_end, update_end)
        return let(
            ends,
            lambda prev_ends: F.filter(
                chunk, lambda span, i: span.start_char >= get(prev_ends, i)
            ),
        )

    def filter_all_chunks(chunks: Column) -> Column:
        ends = scan_left(
            chunks,
            lit(0).cast("long"),
            lambda acc, chunk: aggregate(chunk, acc, update_end),
        )
        return flatten(zip_with(chunks, F.slice(ends, 1, F.size(chunks)), filter_chunk))

    return let(let(spans, lambda bound: chunk_array(bound)), filter_all_chunks)


def scan_left(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return every accumulator value of a left fold, starting with ``initial``."""
    return aggregate(
        items,
        array(initial),
        lambda acc, item: array_append(acc, merge(element_at(acc, -1), item)),
    )
