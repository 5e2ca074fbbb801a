"""Weighted source mixing with pivotal sampling (dependent rounding), using only built-in DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wordmill.llm.columns import document_key, unwrap_rows, word_count, wrap_rows
from wordmill.runtime.joins import broadcast_if_small, lookup
from wordmill.runtime.storage import materialize

Weights = Callable[[DataFrame], DataFrame]
"""A transform that adds a ``weight`` column to a DataFrame of ``source, source_size`` with one row per source."""

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key applies to documents with a null source."""
    non_null_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(non_null_weights)).cast("array<string>"),
            lit(list(non_null_weights.values())),
        )
        weight = when(col("source").isNull(), weights.get(None)).otherwise(
            weight_map[col("source")]
        )
        return sources.withColumn("weight", coalesce(weight, lit(float(default))))

    return add_weights


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(asc_nulls_last("source")).withColumn(
            "place", monotonically_increasing_id()
        )
        ordered = materialize(ordered, "sources").withColumn(
            "part", shiftright("place", _ROW_BITS)
        )
        # This unpartitioned window only sees one row per partition of the sorted data.
        offset = F.sum("count").over(Window.orderBy("part")) - col("count")
        partition_offsets = (
            ordered.groupBy("part").count().select("part", offset.alias("earlier"))
        )
        rank = col("earlier") + col("place") % (1 << _ROW_BITS)
        weight = get(
            lit([float(weight) for weight in cycle]), (rank % len(cycle)).cast("int")
        )
        return ordered.join(broadcast(partition_offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's word count (``size``) and ``copies``, plus its source's ``source_size`` and ``target``.

    A budget of ``share`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source size, and any excess is redistributed to the other sources. Each document has a
    sampling rate of ``target / source_size``. It always gets the integer part, and the fractional parts are rounded
    jointly by pivotal sampling (Deville and Tillé, 1998): fractional mass, measured in words, is randomly
    transferred between two documents until one has a full copy or none, and the other is then paired with the next
    document. This preserves the source's total word count and each document's expected number of copies. Groups of
    about ``fan_in`` documents are processed in parallel, and their residuals are merged in a tree reduction. The
    final residual of each source is rounded to the nearest integer, so a source deviates from its target by at most
    half a document.

    The result is deterministic given the rows and ``seed``. Null sources and null ids are treated as ordinary
    values. Null or empty text has size 0 and gets only the integer part of its rate. Duplicate rows are all counted
    and get the same number of copies. Long texts are counted and copied in full, never truncated. Empty input
    returns no rows.
    """
    key = document_key(id_column, source_column, text_column)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source_column).cast("string").alias("source"))
    sizes = docs.select(
        key.alias("key"),
        source_key.alias("origin"),
        word_count(col(text_column)).alias("size"),
    )
    units = sizes.groupBy("key", "origin").agg(
        F.max("size").alias("size"), F.sum("size").alias("words")
    )
    units = materialize(units, "sizes")

    sources = units.groupBy("origin.source").agg(
        F.sum("words").alias("source_size"), count("*").alias("n_units")
    )
    targets = _compute_targets(
        materialize(weights(sources), "weights"), share, max_copies
    )
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_copies))
    )
    targets = targets.select(
        struct("source").alias("origin"),
        "source_size",
        "n_units",
        "target",
        rate.alias("rate"),
    )
    unit_rates = lookup(units, targets, ["origin"], "inner", salt_by=["key"])

    max_source_units = targets.agg(F.max("n_units")).first()[0] or 0
    rounded_up = _round_fractions(
        unit_rates, max_source_units, fan_in, seed
    ).withColumn("extra", lit(1))
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int")
    plan = unit_rates.join(rounded_up, ["key", "origin"], "left").withColumn(
        "copies", copies
    )
    output_columns = ("size", "source_size", "target", "copies")
    plan = materialize(plan.select("key", "origin", *output_columns), "mix")
    planned = wrap_rows(docs, key=key, origin=source_key).join(
        broadcast_if_small(plan), ["key", "origin"]
    )
    return unwrap_rows(planned, **{name: col(name) for name in output_columns})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **plan_options: float,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix` with ``plan_options``. Row values are unchanged."""
    wrapped = wrap_rows(
        docs, doc_id=col(id_column), text=col(text_column), source=col(source_column)
    )
    planned = plan_mix(wrapped, weights, **plan_options)
    return unwrap_rows(planned.select("row", explode(array_repeat(lit(0), "copies"))))


def _compute_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit weight until no more sources reach their cap."""
    cap = col("source_size").cast("double") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _round_fractions(
    unit_rates: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``key`` and ``origin`` of documents whose fractional copy is rounded up."""
    mass = (col("rate") - floor("rate")) * col("words")
    node = pmod(xxhash64(lit(seed), "key"), ceil(col("n_units") / fan_in))
    residuals = unit_rates.filter(mass > 0).select(
        "origin",
        node.alias("node"),
        struct("key", "words", mass.alias("mass")).alias("unit"),
    )
    levels = []
    while not levels or fan_in ** len(levels) < max_source_units:
        level_seed = lit(f"{seed}/{len(levels)}")
        permuted = sort_array(
            collect_list(struct(F.hash(level_seed, "unit.key").alias("turn"), "unit"))
        )
        nodes = residuals.groupBy("origin", "node").agg(permuted["unit"].alias("units"))
        node_states = nodes.select(
            "origin", "node", _pivotal_sample(col("units"), level_seed).alias("state")
        )
        levels.append(materialize(node_states, "rounding"))
        residuals = levels[-1].selectExpr(
            "origin", f"node div {fan_in} AS node", "state.unit"
        )

    rounded_up = residuals.filter("2 * unit.mass >= unit.words").select(
        "unit.key", "origin"
    )
    for level in levels:
        rounded_up = rounded_up.union(level.select(explode("state.whole"), "origin"))
    return rounded_up


def _pivotal_sample(units: Column, seed: Column) -> Column:
    """Run pivotal sampling on a node's units. Return the selected keys (``whole``) and the residual ``unit``."""

    def pivotal_step(state: Column, second: Column) -> Column:
        first = state["unit"]
        selected_keys = state["whole"]
        total_mass = first["mass"] + second["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            selected_state = _build_state(
                donor,
                total_mass - recipient["words"],
                array_append(selected_keys, recipient["key"]),
            )
            return when(total_mass >= recipient["words"], selected_state).otherwise(
                _build_state(recipient, total_mass, selected_keys)
            )

        # The first unit gets its minimum or maximum feasible mass, with probabilities that preserve its expected mass.
        min_mass = greatest(total_mass - second["words"], lit(0.0))
        max_mass = least(total_mass, first["words"])
        uniform_draw = shiftrightunsigned(xxhash64(seed, second["key"]), 11) / float(
            1 << 53
        )
        transfer_to_first = (
            uniform_draw * (max_mass - min_mass) < first["mass"] - min_mass
        )
        return when(transfer_to_first, transfer_mass(first, second)).otherwise(
            transfer_mass(second, first)
        )

    initial_state = _build_state(
        units[0], units[0]["mass"], F.slice(array(units[0]["key"]), 1, 0)
    )
    return aggregate(F.slice(units, 2, size(units)), initial_state, pivotal_step)


def _build_state(unit: Column, mass: Column, selected_keys: Column) -> Column:
    residual = struct(
        unit["key"].alias("key"), unit["words"].alias("words"), mass.alias("mass")
    )
    return struct(residual.alias("unit"), selected_keys.alias("whole"))
