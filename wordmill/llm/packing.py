"""Sequence packing for tokenized documents: pair large pieces, then place small ones by best-fit decreasing."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wordmill.llm.batches import (
    LARGE_SLICE_BYTES,
    from_byte_buffer,
    lengths_to_offsets,
    prepare_text_workers,
    ranges,
    iter_text_slices,
)
from wordmill.llm.tokens import ID_TYPE, worker_encoder
from wordmill.runtime.joins import repartition_if_small
from wordmill.runtime.session import changed_settings
from wordmill.runtime.storage import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_RUNS_SCHEMA = "length long, first_rank long, n_pieces long, first_sequence long, per_sequence long, first_offset long"
# Once every core has several tasks, assign multiple shards per task to avoid creating many tiny shuffle blocks.
_TASKS_PER_CORE, _MOST_SHARDS_PER_TASK = 8, 16


class Run(NamedTuple):
    """Equal-length pieces with consecutive ranks, distributed evenly across consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    *,
    end_id: int = 0,
    shard_documents: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded with ``tokenizer_file``, a ``tokenizers`` definition on the driver, and terminated with
    ``end_id``. Only documents that exceed the capacity are split: the first piece holds the remainder and the rest
    are full length. Returns one row per piece: ``doc_id, piece``, its ``start`` and ``length`` in the document, its
    token ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and its ``offset`` in that sequence. Pieces
    are contiguous within a sequence.

    :func:`plan_sequences` builds a global packing plan from the histogram of piece lengths. Each piece is joined to
    the plan by its rank among pieces of the same length. Ranks are computed in hash shards of about
    ``shard_documents`` pieces; sharding does not affect the number of sequences. Texts are tokenized once, and
    token ids are stored and shuffled once. The result is independent of the cluster and of partitioning.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a null
    id. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    prepare_text_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )
    tokenize_and_split = partial(
        _cut, definition=definition, capacity=capacity, end_id=end_id
    )
    pieces = repartition_if_small(texts, "doc_id").mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )
    # The high bytes of token ids are mostly zero, which only codecs with entropy coding compress well.
    with changed_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        pieces = materialize(
            pieces.withColumn("digest", xxhash64("doc_id", "piece", "ids")), "pieces"
        )

    plan = plan_sequences(dict(pieces.groupBy("length").count().collect()), capacity)
    return (
        _rank_pieces(pieces, shard_documents)
        .join(broadcast(spark.createDataFrame(plan, _RUNS_SCHEMA)), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            *pieces.drop("digest").columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Build a packing plan from ``counts``, which maps each piece length to its number of pieces.

    At most two pieces longer than a third of the capacity fit in a sequence, so these are paired greedily: the
    longest with the longest other piece that fits. Smaller pieces are then placed by best-fit decreasing.
    Sequences with the same layout are filled in bulk, so the plan size scales with the capacity, not the counts.
    """
    remaining = dict(counts)
    runs = []
    gaps = []
    n_opened = 0

    def add_run(
        length: int, per_sequence: int, first_sequence: int, n_sequences: int, gap: int
    ) -> int:
        n_pieces = per_sequence * n_sequences
        runs.append(
            Run(
                length,
                counts[length] - remaining[length],
                n_pieces,
                first_sequence,
                per_sequence,
                capacity - gap,
            )
        )
        remaining[length] -= n_pieces
        return gap - per_sequence * length

    sorted_lengths = sorted(counts)
    n_small = bisect_right(sorted_lengths, capacity // 3)
    small_lengths = sorted_lengths[:n_small]
    large_lengths = sorted_lengths[n_small:]
    while large_lengths:
        longest = large_lengths.pop()
        per_sequence = min(capacity // longest, remaining[longest])
        if per_sequence == 1 and (
            n_candidates := bisect_right(large_lengths, capacity - longest)
        ):
            paired_length = large_lengths[n_candidates - 1]
            n_sequences = min(remaining[longest], remaining[paired_length])
            gap = add_run(longest, 1, n_opened, n_sequences, capacity)
            gap = add_run(paired_length, 1, n_opened, n_sequences, gap)
            if not remaining[paired_length]:
                del large_lengths[n_candidates - 1]
        else:
            n_sequences = remaining[longest] // per_sequence
            gap = add_run(longest, per_sequence, n_opened, n_sequences, capacity)
        if remaining[longest]:
            large_lengths.append(longest)
        insort(gaps, (gap, n_opened, n_sequences))
        n_opened += n_sequences

    # Represent unopened sequences as full-capacity gaps. One per remaining piece is always enough.
    gaps.append((capacity, n_opened, sum(remaining.values())))
    for length in reversed(small_lengths):
        while remaining[length]:
            gap, first_sequence, n_available = gaps.pop(bisect_left(gaps, (length,)))
            per_sequence = min(gap // length, remaining[length])
            n_sequences = min(n_available, remaining[length] // per_sequence)
            insort(
                gaps,
                (
                    add_run(length, per_sequence, first_sequence, n_sequences, gap),
                    first_sequence,
                    n_sequences,
                ),
            )
            if n_sequences < n_available:
                insort(
                    gaps, (gap, first_sequence + n_sequences, n_available - n_sequences)
                )
    return runs


def _cut(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], LARGE_SLICE_BYTES)
    ):
        ids, offsets = worker_encoder(definition.value).encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(docs)), n_pieces)
        piece_index = ranges(np.zeros_like(n_pieces), n_pieces)
        end = (
            doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": from_byte_buffer(
                    ids.view(np.uint8),
                    lengths_to_offsets(end - start) * ID_TYPE.itemsize,
                ).cast(pa.binary()),
            }
        )


def _rank_pieces(pieces: DataFrame, pieces_per_shard: int) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, sharded so that no length is sent to a single task."""
    n_shards = max(-(-pieces.count() // pieces_per_shard), 1)
    min_tasks = min(
        n_shards, _TASKS_PER_CORE * pieces.sparkSession.sparkContext.defaultParallelism
    )
    n_tasks = max(min_tasks, -(-n_shards // _MOST_SHARDS_PER_TASK))
    pieces = pieces.withColumn("shard", pmod("digest", n_shards))
    group_keys = ["shard", "length"]

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        pieces.groupBy(*group_keys)
        .count()
        .select(*group_keys, rank_offset.alias("n_earlier"))
    )
    shard_window = Window.partitionBy(*group_keys).orderBy(
        "doc_id", "piece", "start", "ids"
    )
    return (
        pieces.repartition(n_tasks, *group_keys)
        .withColumn("number", row_number().over(shard_window))
        .join(shard_offsets.hint("merge"), group_keys)
        .withColumn("rank", col("n_earlier") + col("number") - 1)
    )
