import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from wordmill.llm.batches import Words, split_leading_rows, rebatch, rebatch_by_key


def make_batches(values: list, sizes: list[int]) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({"value": chunk})
        for chunk in np.split(np.array(values), np.cumsum(sizes))
    ]


@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aé😀")))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.array().to_pylist() == [
        f"{word} ".encode() for text in texts for word in split_words(text)
    ]


def test_rebatching_preserves_all_rows():
    batches = make_batches([1, 1, 1, 2, 2, 3, 4], [2, 0, 2])
    assert [batch["value"].to_pylist() for batch in rebatch(batches, 3)] == [
        [1, 1, 1],
        [2, 2, 3],
        [4],
    ]
    assert [
        batch["value"].to_pylist() for batch in rebatch_by_key(batches, "value")
    ] == [[1, 1, 1], [2, 2, 3], [4]]


def test_collects_leading_rows_and_streams_remaining_batches():
    leading_rows, remaining_batches = split_leading_rows(
        make_batches([True, True, True, False, False], [2, 2]), "value"
    )
    assert (len(leading_rows), [len(batch) for batch in remaining_batches]) == (
        3,
        [1, 1],
    )
    assert split_leading_rows([], "value")[0] is None
