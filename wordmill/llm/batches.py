"""Helpers for processing Arrow batches as NumPy arrays within a Spark task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh64_intdigest

from wordmill.runtime.session import ship_package

SPACE = 0x20
# A task's intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1024 * 1024
# For operations that benefit from processing more text at once.
LARGE_SLICE_BYTES = 4 * SLICE_BYTES
_HASH_BATCH_SIZE = 65_536
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already sets a limit.

    Both the JVM and the Python worker hold several off-heap copies of each batch. Spark reads the limit at execution
    time, so the setting is not restored.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(LARGE_SLICE_BYTES))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices covering about ``target_bytes`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target_bytes).tolist()
    yield from (slice(start, end) for start, end in pairwise([*starts, len(texts)]))
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain these allocations.
    pa.default_memory_pool().release_unused()


def split_leading_rows(
    batches: Iterable[pa.RecordBatch], flag_column: str
) -> tuple[pa.RecordBatch | None, Iterator[pa.RecordBatch]]:
    """Return the flagged rows as one batch (or None) and a lazy iterator of the rest. Flagged rows must come first."""
    batches, leading, remainder = iter(batches), [], []
    for batch in batches:
        n_flagged = batch[flag_column].true_count
        if n_flagged:
            leading.append(batch[:n_flagged])
        if n_flagged < len(batch):
            remainder.append(batch[n_flagged:])
            break
    return pa.concat_batches(leading) if leading else None, (
        batch for part in (remainder, batches) for batch in part
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``batch_size`` rows. The last batch may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= batch_size:
            rows = pa.concat_batches(buffered)
            end = len(rows) - len(rows) % batch_size
            yield from (
                rows[start : start + batch_size] for start in range(0, end, batch_size)
            )
            buffered = [rows[end:]]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by a numeric ``key`` so that all rows with the same key are in the same batch."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        last_group_start = int(find_run_starts(rows[key].to_numpy())[-1])
        if last_group_start:
            yield rows[:last_group_start]
        buffered = [rows[last_group_start:]]
    yield from buffered


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace only and indexed consecutively across the batch."""

    data: np.ndarray
    """The bytes of all words, each word followed by one space."""
    offsets: np.ndarray
    """The start offset of each word in ``data``, followed by the total length of ``data``."""
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = to_byte_buffer(texts)
        data = np.insert(data, text_offsets[1:], SPACE)
        is_space = is_ascii_whitespace(data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        keep_mask = is_word_end | ~is_space
        space_offsets = np.flatnonzero(is_space[keep_mask])
        data = data[keep_mask]
        data[space_offsets] = SPACE
        bounds = np.searchsorted(
            np.flatnonzero(is_word_end), text_offsets + np.arange(len(text_offsets))
        )
        return cls(data, np.concatenate([[0], space_offsets + 1]), bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def array(self) -> pa.LargeBinaryArray:
        """Return the words as a binary array, each with its trailing space."""
        return from_byte_buffer(self.data, self.offsets)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        sums = np.zeros(len(self.bounds) - 1)
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums

    def hash_runs(
        self, positions: np.ndarray, length: np.ndarray | int, seed: int
    ) -> np.ndarray:
        """Return the XXH64 hash of the space-joined n-gram of ``length`` words starting at each word position."""
        content = self.data.tobytes()
        starts = self.offsets[positions]
        ends = self.offsets[positions + length] - 1
        hashes = np.empty(len(positions), np.uint64)
        for batch_start in range(0, len(positions), _HASH_BATCH_SIZE):
            part = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
            ngrams = [
                content[start:end]
                for start, end in zip(
                    starts[part].tolist(), ends[part].tolist(), strict=True
                )
            ]
            hashes[part] = np.fromiter(
                map(xxh64_intdigest, ngrams, repeat(seed)), np.uint64, len(ngrams)
            )
        return hashes
