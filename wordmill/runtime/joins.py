"""Size-aware join and repartitioning helpers."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wordmill.runtime.session import changed_settings
from wordmill.runtime.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.wordmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# A table's decoded size may be up to _DECODED_FACTOR times the broadcast limit.
# That check is skipped if its on-disk size is at most 1 / _UNMEASURED_PART of the limit.
_DECODED_FACTOR, _UNMEASURED_PART = 4, 16
_FIELD_BYTES = 8

# Count keys per hash slot so the counts table stays small regardless of key cardinality.
_SLOTS_PER_PARTITION = 128
_MIN_HOT_SLOT_ROWS = 100

# Below these per-core sizes, Spark leaves cores idle during a scan and after a shuffle, respectively.
_SCAN_BYTES_PER_CORE = 16 * 1024 * 1024
_SHUFFLE_BYTES_PER_CORE = 1024 * 1024

# 1 MB of text on disk expands to on the order of 100 MB of word rows, which a task can still sort in memory.
TASK_BYTES_SETTING = "spark.wordmill.taskBytes"
DEFAULT_TASK_BYTES = 1024 * 1024
# Above this count, tasks get larger instead, because shuffle blocks would become too small.
_MAX_TASKS = 2**15
_UNKNOWN_BYTES = 2**63 - 1
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on its source files. Unknown sizes are very large."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a table fits the broadcast limit on disk, and a fixed multiple of the limit once decoded.

    Repetitive values can compress 30x, so the decoded size is measured for all but the smallest tables.
    """
    limit = _get_broadcast_limit(table)
    source_bytes = estimate_source_bytes(table)
    if not limit // _UNMEASURED_PART < source_bytes <= limit:
        return source_bytes <= limit
    row_bytes = octet_length(struct("*").cast("string")) + _FIELD_BYTES * (
        len(table.columns) + 1
    )
    return (
        table.select(row_bytes.alias("size")).agg(F.sum("size")).first()[0] or 0
    ) <= _DECODED_FACTOR * limit


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast ``table`` if it fits the limit; otherwise use a shuffle join. Assumes the join keys are not skewed."""
    if can_broadcast(table):
        return broadcast(table)
    # Spark also uses the on-disk size, so it would auto-broadcast a table that is only small when compressed.
    return (
        table.hint("merge")
        if estimate_source_bytes(table) <= _get_broadcast_limit(table)
        else table
    )


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str],
    store_rows: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table on keys that may be heavily skewed, such as words or names.

    A table within the broadcast limit is broadcast to avoid shuffling ``rows``. Larger tables use a salted join:
    a first pass over ``rows`` finds the hot keys, only the table rows for those keys are replicated, and ``rows``
    is distributed across the replicas by hashing the ``salt_by`` columns. Rows with a null key never match and
    are spread across all partitions. Salts depend only on row content, so they are stable across task retries.
    With ``store_rows``, both passes read a materialized copy, so ``rows`` is computed once with either strategy.
    """
    if can_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    if store_rows:
        rows = materialize(rows, "lookup")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    has_key = reduce(and_, (col(key).isNotNull() for key in on))
    # Keys must hash identically on both sides, even when the join would widen a key's type.
    same_type_columns = {name for name, _ in set(rows.dtypes) & set(table.dtypes)}
    key_hash = xxhash64(
        *(
            col(key) if key in same_type_columns else col(key).cast("string")
            for key in on
        )
    )
    slot = pmod(key_hash, n_partitions * _SLOTS_PER_PARTITION)
    hot_slots = broadcast(
        _find_hot_slots(rows.filter(has_key).select(slot.alias("_slot")), n_partitions)
    )
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_slot", slot)
            .join(hot_slots, "_slot", "left")
            .withColumn("_salt", salt)
            .drop(*hot_slots.columns)
        )

    row_salt = when(has_key, pmod(xxhash64(*salt_by), n_salts)).otherwise(
        xxhash64(*salt_by)
    )
    all_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(table, all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_words(words: DataFrame, resource: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join document words to a resource table without tokenizing the text twice."""
    return lookup(words, resource, on, salt_by=["doc_key"], store_rows=True)


def _find_hot_slots(slots: DataFrame, n_partitions: int) -> DataFrame:
    """Return salt counts for hash slots larger than an average partition. There are fewer than ``n_partitions``."""
    counts = materialize(slots.groupBy("_slot").count(), "slots")
    skew_threshold = max(
        (counts.agg(F.sum("count")).first()[0] or 0) / n_partitions, _MIN_HOT_SLOT_ROWS
    )
    return counts.select(
        "_slot", ceil(col("count") / skew_threshold).alias("_n_salts")
    ).filter("_n_salts > 1")


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores, by ``key`` or round-robin, if the input is too small for a parallel scan.

    Large inputs are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_source_bytes(rows) >= cores * _SCAN_BYTES_PER_CORE:
        return rows
    return rows.repartition(cores, *key)


def partition_by(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` before work with a high cost per byte, keeping task size stable as the input grows.

    Spark sizes tasks by bytes read, so it would coalesce a small input into a few tasks and give the tasks of a
    large input more words than they can sort in memory. A large input already grouped by ``key`` is not reshuffled;
    use :func:`scoped_shuffle_sizing` to size its tasks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = _estimate_task_count(rows)
    if (
        estimate_source_bytes(rows) < cores * _SHUFFLE_BYTES_PER_CORE
        and (n_tasks or 0) <= 2 * cores
    ):
        return rows.repartition(2 * cores, *key)
    shuffle_sizing_active = rows.sparkSession.conf.get(
        _ADVISORY_PARTITION_SIZE_SETTING, None
    ) == str(_get_task_bytes(rows))
    if n_tasks is None or shuffle_sizing_active or _is_grouped_by(rows, key):
        return rows.repartition(*key)
    return rows.repartition(max(n_tasks, 2 * cores), *key)


def scoped_shuffle_sizing(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size aggregation and window shuffles as :func:`partition_by` would for ``rows``.

    Their partition count comes only from the session settings, so those are overridden until the context exits.
    """
    spark = rows.sparkSession
    n_tasks = _estimate_task_count(rows)
    if n_tasks is None or n_tasks <= 2 * spark.sparkContext.defaultParallelism:
        return changed_settings(spark, {})
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    overrides = {
        initial_partitions_key: max(n_tasks, configured_partitions),
        _ADVISORY_PARTITION_SIZE_SETTING: _get_task_bytes(rows),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": _get_task_bytes(rows)
        // 2,
    }
    return changed_settings(
        spark, {name: str(value) for name, value in overrides.items()}
    )


def _get_task_bytes(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count for ``rows``, or return None if any source size is unknown.

    Sums the plan's leaf sizes, because Spark estimates a join's size as the product of its inputs.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return (
        min(math.ceil(total_bytes / _get_task_bytes(rows)), _MAX_TASKS)
        if total_bytes < _UNKNOWN_BYTES
        else None
    )


def _is_grouped_by(rows: DataFrame, key: Sequence[str]) -> bool:
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Aggregate" and node.children().size() == 1:
        node = node.children().head()
    if node.nodeName() != "Aggregate":
        return False
    grouping_exprs = node.groupingExpressions()
    return [
        grouping_exprs.apply(index).sql() for index in range(grouping_exprs.size())
    ] == list(key)
