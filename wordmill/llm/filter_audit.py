"""Audit how many rows each filter in a chain removes, across all valid filter orders.

The remaining rows depend only on the *set* of filters applied so far, not on their order. These sets form a lattice
in which an edge applies one more filter and an order is a path from the empty set to the full set. Row counts are
therefore computed once per edge. The number of orders that use an edge is its incoming paths times its outgoing paths.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    substring,
    unhex,
    when,
)

from wordmill.llm.columns import NON_WHITESPACE_PATTERN
from wordmill.runtime.joins import broadcast_if_small
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

# The lattice doubles in size with each filter, and summing over more orders could overflow.
MAX_FILTERS = 10
MAX_LISTED_ORDERS = 40_320

_STEP_SCHEMA = pa.schema(
    {"filter_order": pa.list_(pa.string()), "step": pa.int32(), "edge": pa.int32()}
)


@dataclass(frozen=True)
class FilterLattice:
    """Subsets of ``filters``, encoded as bitmasks. ``before`` holds ``(earlier, later)`` ordering constraints."""

    filters: tuple[str, ...]
    before: tuple[tuple[str, str], ...] = ()

    def __post_init__(self):
        if not 1 <= len(self.filters) <= MAX_FILTERS:
            raise ValueError(f"An audit takes between 1 and {MAX_FILTERS} filters")
        if unknown := {name for pair in self.before for name in pair} - set(
            self.filters
        ):
            raise ValueError(f"No such filters: {', '.join(sorted(unknown))}")
        if not self.n_orders:
            raise ValueError("No order of the filters satisfies all of before")

    @cached_property
    def edges(self) -> dict[tuple[int, int], int]:
        """Number of orders that use each ``(applied filter bitmask, next filter index)`` edge. Omits unused edges."""
        n_states = 1 << len(self.filters)
        steps = [
            (state, index)
            for state in range(n_states)
            for index in self._next_filters(state)
        ]
        paths_to = [1] + [0] * (n_states - 1)
        paths_from = [0] * (n_states - 1) + [1]
        for state, index in steps:
            paths_to[state | 1 << index] += paths_to[state]
        for state, index in reversed(steps):
            paths_from[state] += paths_from[state | 1 << index]
        counts = {
            (state, index): paths_to[state] * paths_from[state | 1 << index]
            for state, index in steps
        }
        return {step: count for step, count in counts.items() if count}

    @property
    def n_orders(self) -> int:
        return sum(count for (state, _), count in self.edges.items() if not state)

    def orders(self, state: int = 0) -> Iterator[tuple[str, ...]]:
        """Yield every valid order of the filters not yet applied in the ``state`` bitmask."""
        if state + 1 == 1 << len(self.filters):
            yield ()
        for index in self._next_filters(state):
            yield from (
                (self.filters[index], *rest) for rest in self.orders(state | 1 << index)
            )

    def path(self, order: Sequence[str]) -> list[tuple[int, int]]:
        """Return the lattice edges traversed by ``order``."""
        indices = (
            [self.filters.index(name) for name in order]
            if sorted(order) == sorted(self.filters)
            else []
        )
        steps = [
            (sum(1 << earlier for earlier in indices[:pos]), index)
            for pos, index in enumerate(indices)
        ]
        if not steps or any(step not in self.edges for step in steps):
            raise ValueError(
                f"{', '.join(order)} is not an allowed order of all filters"
            )
        return steps

    def _next_filters(self, state: int) -> list[int]:
        pending = {
            name for index, name in enumerate(self.filters) if not state >> index & 1
        }
        ready = pending - {
            later for earlier, later in self.before if earlier in pending
        }
        return [index for index, name in enumerate(self.filters) if name in ready]


@dataclass(frozen=True)
class FilterAudit:
    """Audit results. ``edges`` has one row per ``part`` and ``edge`` id, which applies ``filter`` in ``n_orders`` orders.

    The per-edge row counts are ``kept`` (remaining after the filter), ``removed`` (dropped by it), ``redundant``
    (failing it but already dropped) and ``<name>_lost`` (dropped rows in each tracked category). The per-filter counts
    are identical on all of a filter's edges: ``fails``, ``unique_fails`` (failing only this filter) and ``shapley``
    (``removed`` summed over all orders).
    """

    lattice: FilterLattice
    edges: DataFrame

    def by_filter(self) -> DataFrame:
        """Return one row per part and filter. ``shapley_value`` is the mean number of rows it removes over all orders."""
        totals = self.edges.select(
            "part", "filter", "fails", "unique_fails", "shapley"
        ).distinct()
        return totals.withColumn(
            "shapley_value", col("shapley") / self.lattice.n_orders
        )

    def by_step(self, orders: Iterable[Sequence[str]] | None = None) -> DataFrame:
        """Return the edge metrics for each 1-based ``step`` of each ``filter_order``. Defaults to all valid orders."""
        if orders is None and self.lattice.n_orders > MAX_LISTED_ORDERS:
            raise ValueError(
                f"There are {self.lattice.n_orders} orders; name those to list"
            )
        edge_ids = {edge: index for index, edge in enumerate(self.lattice.edges)}
        steps = [
            {"filter_order": list(order), "step": step, "edge": edge_ids[edge]}
            for order in (self.lattice.orders() if orders is None else orders)
            for step, edge in enumerate(self.lattice.path(order), 1)
        ]
        steps_df = self.edges.sparkSession.createDataFrame(
            pa.Table.from_pylist(steps, _STEP_SCHEMA)
        )
        return self.edges.join(broadcast_if_small(steps_df), "edge").drop(
            "edge", "n_orders"
        )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    *,
    part: Column | None = None,
    tracked: Mapping[str, Column] | None = None,
    before: Iterable[tuple[str, str]] = (),
) -> FilterAudit:
    """Audit a filter chain within each ``part``. ``fail_conditions`` maps filter names to their rejection predicates.

    ``tracked`` defines row categories, such as high-quality rows, whose removals are counted separately. ``before``
    constrains the filter order, as in :class:`FilterLattice`. A null condition is treated as false and a null part as
    the empty string. All rows are counted, including duplicates. Every part gets all edges, even those with zero
    counts. Empty input produces no parts.

    The input is scanned once and pre-aggregated before the shuffle to one count per part and set of failed filters,
    so shuffle size does not depend on part size or on the other input columns.
    """
    lattice, tracked = (
        FilterLattice(tuple(fail_conditions), tuple(before)),
        tracked or {},
    )
    ship_package(df.sparkSession)
    failed_mask = sum(
        when(fails, 1 << index).otherwise(0)
        for index, fails in enumerate(fail_conditions.values())
    )
    part = coalesce((lit("") if part is None else part).cast("string"), lit(""))
    category_flags = array(lit(True), *tracked.values())
    flagged = df.select(
        part.alias("part"), failed_mask.alias("failed"), category_flags.alias("kinds")
    )
    counts = array(
        *(count_if(col("kinds")[index]) for index in range(len(tracked) + 1))
    )
    histograms = flagged.groupBy("part", "failed").agg(counts.alias("counts"))

    names = [
        "n_orders",
        "kept",
        "redundant",
        "fails",
        "unique_fails",
        "shapley",
        "removed",
    ]
    names += [f"{name}_lost" for name in tracked]
    schema = ", ".join(
        ["part string, edge int, filter string", *(f"`{name}` long" for name in names)]
    )
    count_edges = partial(_count_edges, lattice=lattice, names=names)
    return FilterAudit(
        lattice,
        histograms.groupBy("part").applyInArrow(
            lambda table: count_edges(table), schema
        ),
    )


def compute_text_statistics(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **extra_columns: Column,
) -> DataFrame:
    """Compute the statistics used by common text filters in one pass. Returns one row per input row, without the text.

    The output has ``doc_id, n_chars, n_capitals`` (A to Z), ``n_words, n_distinct_words``, any ``extra_columns``, and
    ``is_copy``, which is true if a row with a smaller id has the same text. Null text is treated as empty, and long
    text is never truncated. Rows with a null id are excluded from duplicate detection, and rows with the same id are
    not considered copies of each other.
    """
    text = coalesce(col(text_column), lit(""))
    words = col("words")
    tokenized = docs.select(
        col(id_column).alias("doc_id"),
        *(column.alias(name) for name, column in extra_columns.items()),
        unhex(substring(sha2(text, 256), 1, 32)).alias("digest"),
        length(text).cast("long").alias("n_chars"),
        regexp_count(text, lit("[A-Z]")).cast("long").alias("n_capitals"),
        regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0).alias("words"),
    )
    counts = {
        "n_words": size(words).cast("long"),
        "n_distinct_words": size(array_distinct(words)).cast("long"),
    }
    stats = materialize(tokenized.withColumns(counts).drop("words"), "statistics")
    # Include the id in the join key so that heavily duplicated texts do not skew the join.
    originals = stats.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_original")
    )
    flagged = stats.join(originals, ["digest", "doc_id"], "left")
    return flagged.withColumn(
        "is_copy", isnotnull("doc_id") & isnull("is_original")
    ).drop("digest", "is_original")


def _count_edges(
    histogram: pa.Table, lattice: FilterLattice, names: Sequence[str]
) -> pa.Table:
    """Compute one part's edge metrics from its row counts per failure bitmask (total, then each tracked category)."""
    n_filters = len(lattice.filters)
    counts = np.array(histogram["counts"].to_pylist(), np.int64)
    mask_counts = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    mask_counts[histogram["failed"].to_numpy()] = counts
    # A filter set keeps the rows whose failures are a subset of its complement, so sum over subsets and reverse.
    subset_sums = mask_counts.reshape(*[2] * n_filters, -1)
    for axis in range(n_filters):
        subset_sums = subset_sums.cumsum(axis)
    kept = subset_sums.reshape(mask_counts.shape)[::-1]

    (states, indices), n_orders = np.array(list(lattice.edges)).T, np.array(
        list(lattice.edges.values())
    )
    filter_bits = 1 << indices
    removed = (kept[states] - kept[states | filter_bits]).T
    fails = kept[0, 0] - kept[filter_bits, 0]
    shapley = np.zeros(n_filters, np.int64)
    np.add.at(shapley, indices, n_orders * removed[0])
    totals = (
        n_orders,
        kept[states | filter_bits, 0],
        fails - removed[0],
        fails,
        mask_counts[filter_bits, 0],
        shapley[indices],
    )
    edges = {
        "part": pa.repeat(histogram["part"][0], len(states)),
        "edge": np.arange(len(states), dtype=np.int32),
        "filter": pa.array(lattice.filters).take(indices),
    }
    return pa.table(edges | dict(zip(names, (*totals, *removed), strict=True)))
