"""Exact substring deduplication across documents, partitioning word windows by minimiser."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    length,
    octet_length,
    struct,
)

from wordmill.llm.batches import (
    LARGE_SLICE_BYTES,
    SPACE,
    Words,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    iter_text_slices,
    rebatch_by_key,
)
from wordmill.llm.columns import document_key, unwrap_rows, wrap_rows
from wordmill.runtime.joins import broadcast_if_small, repartition_if_small
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

_MINIMISER_WORDS = 3
_SAMPLE_FRACTION = 0.005
_MIN_SAMPLE_BYTES = 2 * 1024 * 1024
# Hot minimisers: the skew threshold as a fraction of the average bucket size, and the maximum number to track.
_HOT_SHARE, _MOST_HOT = 0.25, 2**20
# Maximum count and byte length of the frequent sampled super-k-mers that are sent to every task.
_MOST_COMMON, _LONGEST_COMMON = 2**15, 1024
# Longer runs of windows with one partition key come from periodic text; splitting them produces identical chunks.
_MAX_WINDOWS = 32
_BUCKETS_PER_TASK = 4
# Buckets are only grouped while this many groups remain. The group size cap limits how much a task sorts on disk.
_FEWEST_DEPOTS, _MOST_BUCKETS_PER_DEPOT = 512, 256
_SORT_MULTIPLIER = 0x9E37_79B9_7F4A_7C15
_KEY_COLUMNS = ("id", "high", "low")
# A super-k-mer's source position and target bucket. Known duplicates are shuffled without their words.
_ORIGIN_DTYPE = np.dtype(
    [
        *((name, "<i8") for name in _KEY_COLUMNS),
        ("start", "<i4"),
        ("n_windows", "<i4"),
        ("bucket", "<i4"),
        ("is_repeated", "?"),
    ]
)
_PAYLOAD_SCHEMA = "address int, origins binary, words binary"
_RUNS_SCHEMA = "id long, high long, low long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    *,
    bucket_bytes: int = 5 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and ``removed_spans``
    (``start`` and exclusive ``end`` word offsets). Words are compared without normalization, and duplicates are
    detected on the original input.

    A window's minimiser is the smallest hash among its three-word shingles, so equal windows have equal minimisers.
    Consecutive windows that share one form a super-k-mer (Li et al., 2013), which is sent to the minimiser's bucket
    as a single string. This reduces the shuffle from 13x the text size to 3x. There is one bucket per ``bucket_bytes``
    of text. Each bucket sorts its windows and compares their words, so hash collisions cannot affect the result.

    Super-k-mers are shuffled as compressed payloads, and small payloads compress poorly. When there are many buckets,
    they are therefore combined into groups of up to 256. Payloads are built per group, and each group's task sorts
    their contents by bucket, spilling to disk as needed.

    To limit skew, hot minimisers are detected from a sample and their windows are partitioned by window hash instead.
    A super-k-mer is also marked as a duplicate before the shuffle if it appears under a smaller id in the same batch
    or, for the most frequent ones, in the sample. Even a window that appears in every document therefore sends only
    a few hundred copies to its bucket. These optimizations do not change the result.

    A null text has no words, and nothing is removed from a text shorter than one window. Rows that share an id are
    not deduplicated against each other, even if identical. Rows with a null id are excluded from matching. Long texts
    are not truncated and need about 30x their size in task memory. Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    ship_package(docs.sparkSession)
    text = col(text_column)
    id_stats = (
        docs.select(col(id_column).alias("id"), octet_length(text).alias("size"))
        .dropna()
        .groupBy("id")
    )
    id_stats = id_stats.agg(count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))
    has_duplicate_ids, n_bytes = id_stats.selectExpr(
        "max(n_rows) > 1", "greatest(sum(n_bytes), 1)"
    ).first()
    # When ids are unique, the digest is a constant and compresses away in the payloads.
    key = document_key(id_column, *([text_column] if has_duplicate_ids else []))
    texts_df = (
        docs.select(key.alias("key"), text.alias("text"))
        .select("key.id", "key.digest.*", "text")
        .dropna()
    )
    repeats_df = materialize(
        _find_repeated_windows(
            repartition_if_small(texts_df, "id"), n_bytes, window_words, bucket_bytes
        ),
        "repeats",
    )

    @arrow_udf(
        "n_words long, n_removed long, kept_text string, removed_spans array<struct<start long, end long>>"
    )
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut(texts[part], starts[part], ends[part], window_words)
                for part in iter_text_slices(texts)
            ]
        )

    result_df = repartition_if_small(wrap_rows(docs, key=key), "key").join(
        broadcast_if_small(repeats_df), "key", "left"
    )
    result_df = result_df.select(
        "row", remove_spans(col("row")[text_column], "starts", "ends").alias("cut")
    )
    return unwrap_rows(
        result_df,
        **{name: col("cut")[name] for name in result_df.schema["cut"].dataType.names},
    )


def _find_repeated_windows(
    texts_df: DataFrame, n_bytes: int, window_words: int, bucket_bytes: int
) -> DataFrame:
    """Return the unordered ``starts`` and exclusive ``ends`` of the repeated window runs for each document ``key``."""
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(-(-n_bytes // bucket_bytes), 4 * n_partitions)
    sample_df = materialize(
        texts_df.sample(
            min(max(_SAMPLE_FRACTION, _MIN_SAMPLE_BYTES / n_bytes), 1.0), 0
        ),
        "sample",
    )
    hot = find_hot_minimisers(sample_df, window_words, n_buckets)
    common = find_common_super_kmers(sample_df, window_words, hot)

    def find_repeated_runs(payloads: pa.Table) -> pa.Table:
        return _count_bucket(payloads, window_words)

    cores = texts_df.sparkSession.sparkContext.defaultParallelism
    group_size = buckets_per_group(n_buckets, cores)
    build_payloads = partial(
        make_parcels,
        window_words=window_words,
        hot=hot,
        common=common,
        n_buckets=n_buckets,
    )
    payloads_df = texts_df.mapInArrow(
        partial(build_payloads, per_depot=group_size), _PAYLOAD_SCHEMA
    )
    if group_size == 1:
        buckets = payloads_df.repartition(
            max(n_buckets // _BUCKETS_PER_TASK, 4 * cores), "address"
        ).groupBy("address")
        runs_df = buckets.applyInArrow(find_repeated_runs, _RUNS_SCHEMA)
    else:
        runs_df = (
            payloads_df.repartitionById(-(-n_buckets // group_size), "address")
            .mapInArrow(
                partial(_repack_by_bucket, window_words=window_words), _PAYLOAD_SCHEMA
            )
            .sortWithinPartitions("address")
            .mapInArrow(
                partial(_count_sorted_buckets, window_words=window_words), _RUNS_SCHEMA
            )
        )
    # A document's runs never overlap, so adjacent runs can be merged by dropping their shared boundary.
    starts = collect_list("start")
    ends = collect_list("end")
    return (
        runs_df.groupBy(*_KEY_COLUMNS)
        .agg(
            array_except(starts, ends).alias("starts"),
            array_except(ends, starts).alias("ends"),
        )
        .select(
            struct("id", struct("high", "low").alias("digest")).alias("key"),
            "starts",
            "ends",
        )
    )


def buckets_per_group(n_buckets: int, cores: int) -> int:
    """Return how many buckets share a payload, while leaving at least one bucket group per core."""
    return min(max(n_buckets // max(_FEWEST_DEPOTS, cores), 1), _MOST_BUCKETS_PER_DEPOT)


def find_hot_minimisers(
    sample_df: DataFrame, window_words: int, n_buckets: int
) -> np.ndarray:
    """Return the minimisers that would cause bucket skew, estimated from the ``text`` column of a sample."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][part]
            for batch in batches
            for part in iter_text_slices(batch["text"])
        ):
            super_kmers = SuperKmers.of(
                Words.of(texts), window_words, hot=np.empty(0, np.int64)
            )
            yield pa.record_batch(
                {"minimiser": super_kmers.routes, "n_windows": super_kmers.n_windows}
            )

    counts_df = sample_df.select("text").mapInArrow(
        count_windows, "minimiser long, n_windows long"
    )
    counts_df = materialize(counts_df, "minimisers")
    threshold = (
        _HOT_SHARE * (counts_df.agg(F.sum("n_windows")).first()[0] or 0) / n_buckets
    )
    hot_df = (
        counts_df.groupBy("minimiser")
        .agg(F.sum("n_windows").alias("n"))
        .filter(col("n") > max(threshold, window_words))
    )
    return (
        hot_df.orderBy(desc("n"), "minimiser")
        .limit(_MOST_HOT)
        .toArrow()["minimiser"]
        .to_numpy()
    )


def find_common_super_kmers(
    sample_df: DataFrame, window_words: int, hot: np.ndarray
) -> pa.Table:
    """Return the ``words`` of a sample's most frequent super-k-mers, each with the smallest ``id`` containing it."""

    def extract_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[part] for batch in batches for part in iter_text_slices(batch["text"])
        ):
            super_kmers = SuperKmers.of(
                words := Words.of(docs["text"]), window_words, hot
            )
            strings = super_kmers.strings(words, window_words).cast(pa.binary())
            yield pa.record_batch(
                {"words": strings, "id": docs["id"].take(super_kmers.texts)}
            )

    candidates_df = sample_df.mapInArrow(
        extract_super_kmers, "words binary, id long"
    ).filter(length("words") <= _LONGEST_COMMON)
    frequent_df = (
        candidates_df.groupBy("words")
        .agg(F.min("id").alias("id"), count("*").alias("n"))
        .filter("n > 2")
    )
    return frequent_df.orderBy(desc("n"), "words").limit(_MOST_COMMON).toArrow()


@dataclass(frozen=True)
class SuperKmers:
    """Runs of consecutive windows that share a partition key (``routes``), for a batch of texts."""

    texts: np.ndarray
    first_words: np.ndarray
    n_windows: np.ndarray
    routes: np.ndarray

    @classmethod
    def of(cls, words: Words, window_words: int, hot: np.ndarray) -> "SuperKmers":
        counts = np.maximum(words.counts - window_words + 1, 0)
        windows = ranges(words.bounds[:-1], counts)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        if not len(windows):
            return cls(text_indices, windows, windows, windows)
        shingle_words = min(_MINIMISER_WORDS, window_words)
        hashes = words.hash_runs(
            np.arange(len(words) - shingle_words + 1), shingle_words, seed=0
        ).view(np.int64)
        hashes_by_window = sliding_window_view(hashes, window_words - shingle_words + 1)
        partition_keys = hashes_by_window[:, 0].copy()
        for column in hashes_by_window.T[1:]:
            np.minimum(partition_keys, column, out=partition_keys)
        partition_keys = partition_keys[windows]
        is_hot = pc.is_in(pa.array(partition_keys), pa.array(hot)).to_numpy(
            zero_copy_only=False
        )
        partition_keys[is_hot] = hashes_by_window[windows[is_hot]].sum(axis=1)
        starts = find_run_starts(text_indices, partition_keys)
        starts = np.flatnonzero(
            ranges(0 * starts, np.diff(starts, append=len(windows))) % _MAX_WINDOWS == 0
        )
        return cls(
            text_indices[starts],
            windows[starts],
            np.diff(starts, append=len(windows)),
            partition_keys[starts],
        )

    def strings(self, words: Words, window_words: int) -> pa.LargeBinaryArray:
        n_words = self.n_windows + window_words - 1
        data, offsets = to_byte_buffer(
            words.array().take(ranges(self.first_words, n_words))
        )
        return from_byte_buffer(data, offsets[lengths_to_offsets(n_words)])


def make_parcels(
    batches: Iterator[pa.RecordBatch],
    window_words: int,
    hot: np.ndarray,
    common: pa.Table,
    n_buckets: int,
    per_depot: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Build one compressed payload of super-k-mers per slice of texts and group of ``per_depot`` buckets."""
    for docs in (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["text"], LARGE_SLICE_BYTES)
    ):
        words = Words.of(docs["text"])
        super_kmers = SuperKmers.of(words, window_words, hot)
        if not len(super_kmers.routes):
            continue
        strings = super_kmers.strings(words, window_words)
        origins = np.empty(len(strings), _ORIGIN_DTYPE)
        for name in _KEY_COLUMNS:
            origins[name] = docs[name].to_numpy()[super_kmers.texts]
        origins["start"], origins["n_windows"] = (
            super_kmers.first_words - words.bounds[super_kmers.texts],
            super_kmers.n_windows,
        )
        origins["is_repeated"] = _has_smaller_id(
            strings.dictionary_encode().indices.to_numpy(), origins["id"]
        )
        sampled_ids = common["id"].take(
            pc.index_in(strings, common["words"].cast(pa.large_binary()))
        )
        origins["is_repeated"] |= (
            origins["id"] > sampled_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        origins["bucket"] = (
            np.where(
                origins["is_repeated"],
                origins["id"] ^ origins["low"],
                super_kmers.routes,
            )
            % n_buckets
        )
        yield _pack(origins, strings, per_depot)


def _pack(origins: np.ndarray, strings: pa.Array, group_size: int) -> pa.RecordBatch:
    """Compress super-k-mers into one payload per non-empty group of ``group_size`` consecutive buckets."""
    compress = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(origins["bucket"], kind="stable")
    origins = origins[order]
    data, offsets = to_byte_buffer(
        strings.take(pa.array(order, mask=origins["is_repeated"].copy()))
    )
    group_ids = origins["bucket"] // group_size
    starts = find_run_starts(group_ids)
    payload_bounds = list(pairwise([*starts.tolist(), len(origins)]))
    # Transpose the records into byte planes, which are mostly runs of equal values and compress well.
    planes = origins.view(np.uint8).reshape(-1, _ORIGIN_DTYPE.itemsize).T
    return pa.record_batch(
        {
            "address": group_ids[starts],
            "origins": [
                compress(planes[:, start:end].tobytes())
                for start, end in payload_bounds
            ],
            "words": [
                compress(data[offsets[start] : offsets[end]])
                for start, end in payload_bounds
            ],
        }
    )


def _unpack_payloads(
    payloads: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompress payloads into super-k-mer origin records, the bytes of the shuffled words, and word offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(payload), np.uint8)
        for payload in payloads["origins"].to_pylist()
    ]
    origins = (
        np.hstack([plane.reshape(_ORIGIN_DTYPE.itemsize, -1) for plane in planes])
        .T.ravel()
        .view(_ORIGIN_DTYPE)
    )
    data = np.frombuffer(
        b"".join(map(decompress, payloads["words"].to_pylist())), np.uint8
    )
    return origins, data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])


def _repack_by_bucket(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Repack each slice of a bucket group's payloads into one payload per bucket."""
    for payloads in (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["words"], LARGE_SLICE_BYTES)
    ):
        origins, data, word_offsets = _unpack_payloads(payloads)
        n_words = np.where(
            origins["is_repeated"], 0, origins["n_windows"] + window_words - 1
        )
        yield _pack(
            origins,
            from_byte_buffer(data, word_offsets[lengths_to_offsets(n_words)]),
            1,
        )


def _count_sorted_buckets(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    for payloads in rebatch_by_key(batches, "address"):
        for start, end in pairwise(
            [*find_run_starts(payloads["address"].to_numpy()).tolist(), len(payloads)]
        ):
            yield from _count_bucket(payloads[start:end], window_words).to_batches()


def _count_bucket(payloads: pa.Table | pa.RecordBatch, window_words: int) -> pa.Table:
    """Return the runs of windows in a bucket that also appear in a document with a smaller id."""
    origins, data, word_offsets = _unpack_payloads(payloads)
    known_duplicates = origins[origins["is_repeated"]]
    origins = origins[~origins["is_repeated"]]
    codes = from_byte_buffer(data, word_offsets).dictionary_encode().indices

    n_windows = origins["n_windows"].astype(np.int64)
    first_words = lengths_to_offsets(n_windows + window_words - 1)[:-1]
    windows = ranges(first_words, n_windows)
    origin_indices = np.repeat(np.arange(len(origins)), n_windows)
    candidates, group_ids = group_equal_windows(codes.to_numpy(), windows, window_words)
    duplicates = np.sort(
        candidates[
            _has_smaller_id(group_ids, origins["id"][origin_indices[candidates]])
        ]
    )

    windows = windows[duplicates]
    origin_indices = origin_indices[duplicates]
    starts = find_run_starts(origin_indices, windows - np.arange(len(windows)))
    runs = origins[origin_indices[starts]]
    runs["start"] += windows[starts] - first_words[origin_indices[starts]]
    runs["n_windows"] = np.diff(starts, append=len(windows))
    runs = np.concatenate([known_duplicates, runs])
    ends = runs["start"] + runs["n_windows"]
    return pa.table(
        {name: runs[name].copy() for name in (*_KEY_COLUMNS, "start")} | {"end": ends}
    )


def group_equal_windows(
    codes: np.ndarray,
    windows: np.ndarray,
    window_words: int,
    multiplier: int = _SORT_MULTIPLIER,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidate duplicates in ``windows``, and group ids shared only by identical windows.

    ``codes`` holds the dictionary-encoded words. Sorting by a hash of the codes is fast and filters out unique
    windows. If a hash collision is detected, the remaining windows are re-sorted by the codes themselves.
    """
    if not len(windows):
        return windows, windows
    window_codes = sliding_window_view(codes.view(np.uint32), window_words)
    hashes = np.zeros(len(windows), np.uint64)
    for column in window_codes.T:
        hashes += column[windows]
        hashes *= np.uint64(multiplier)
    order = np.argsort(hashes)
    sizes = np.diff(find_run_starts(hashes[order]), append=len(order))
    order = order[np.repeat(sizes > 1, sizes)]
    is_boundary = np.diff(window_codes[windows[order]], axis=0).any(axis=1)
    if (is_boundary & (np.diff(hashes[order]) == 0)).any():
        order = order[np.lexsort(window_codes[windows[order]].T)]
        is_boundary = np.diff(window_codes[windows[order]], axis=0).any(axis=1)
    return order, lengths_to_offsets(is_boundary)[: len(order)]


def _has_smaller_id(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag the rows whose group contains a smaller document id. Group ids must be contiguous from 0."""
    doc_ids, min_doc_ids = np.ascontiguousarray(doc_ids), np.full(
        len(doc_ids), np.iinfo(np.int64).max
    )
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _cut(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray, window_words: int
) -> pa.StructArray:
    words = Words.of(texts)
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    for boundaries, shift, delta in ((starts, 0, 1), (ends, window_words - 1, -1)):
        first_words = np.repeat(
            words.bounds[:-1], boundaries.value_lengths().fill_null(0).to_numpy()
        )
        np.add.at(
            coverage_deltas,
            first_words + boundaries.flatten().to_numpy() + shift,
            delta,
        )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    lengths = np.diff(words.offsets)
    kept_text = from_byte_buffer(
        words.data[np.repeat(~is_removed, lengths)],
        lengths_to_offsets(lengths * ~is_removed)[words.bounds],
    )

    removed_indices = np.flatnonzero(is_removed)
    text_indices = np.searchsorted(words.bounds, removed_indices, side="right") - 1
    run_starts = find_run_starts(
        text_indices, removed_indices - np.arange(len(removed_indices))
    )
    span_starts = removed_indices[run_starts] - words.bounds[text_indices[run_starts]]
    span_ends = span_starts + np.diff(run_starts, append=len(removed_indices))
    spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
    columns = {
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, minlength=len(texts)),
        "kept_text": pc.ascii_rtrim(kept_text.cast(pa.string(), safe=False), " "),
        "removed_spans": pa.ListArray.from_arrays(
            np.searchsorted(text_indices[run_starts], np.arange(len(texts) + 1)), spans
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
