"""Utilities for processing texts as a single code point array in character-level models."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Limits memory use: a task's arrays take on the order of a hundred bytes per character.
_SLICE_SIZE = 1 << 18


def encode_code_points(
    texts: Sequence[str], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the concatenated texts and the start offset of each text.

    ``padding`` spaces are inserted before, between and after the texts.
    """
    joined = (" " * padding).join(["", *texts, ""])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        np.cumsum(lengths + padding) - lengths,
    )


def translate_code_points(
    codes: np.ndarray, translate: Callable[[str], str]
) -> np.ndarray:
    """Map each character through ``translate``, calling it once per distinct character."""
    lookup_table = np.bincount(codes).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        ord(translate(chr(code))) for code in distinct_codes.tolist()
    ]
    return lookup_table[codes]


def sum_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the exact sum of integer ``values`` over each ``[start, end)`` range along the first axis."""
    prefix_sums = np.cumsum(np.insert(values, 0, 0, axis=0), axis=0, dtype=np.int64)
    return prefix_sums[ends] - prefix_sums[starts]


def iter_bounded_slices(sizes: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices whose ``sizes`` sum to roughly ``_SLICE_SIZE``."""
    sizes = sizes.to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_SIZE, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))
