import os
import random
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, make_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from wordmill.llm.packing import assemble_sequences, pack_documents, plan_sequences
from wordmill.llm.queries import sequence_packing, standard_tokenizer
from wordmill.llm.tokens import Encoder

TEXT_FRAGMENTS = [
    *" $\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'sé5😀à×í",
    "  ",
    "word",
    "'ll",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(standard_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(standard_tokenizer()).read_text())


def reference_pack_pieces(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return the zero-based sequence index and the offset of each piece.

    At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first: the longest
    with the longest remaining one that fits. The smaller pieces are then packed using best-fit decreasing.
    """
    placements = [(0, 0)] * len(lengths)
    sequence_lengths = []

    def place_piece(piece: int, sequence: int) -> None:
        if sequence == len(sequence_lengths):
            sequence_lengths.append(0)
        placements[piece] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[piece]

    sorted_pieces = sorted(range(len(lengths)), key=lengths.__getitem__)
    n_small = bisect_right(sorted_pieces, capacity // 3, key=lengths.__getitem__)
    small_pieces = sorted_pieces[:n_small]
    large_pieces = sorted_pieces[n_small:]
    while large_pieces:
        place_piece(large_pieces.pop(), len(sequence_lengths))
        if n_fitting := bisect_right(
            large_pieces, capacity - sequence_lengths[-1], key=lengths.__getitem__
        ):
            place_piece(large_pieces.pop(n_fitting - 1), len(sequence_lengths) - 1)

    gaps = sorted(
        (capacity - length, sequence)
        for sequence, length in enumerate(sequence_lengths)
    )
    for piece in reversed(small_pieces):
        best_fit_index = bisect_left(gaps, (lengths[piece], 0))
        sequence = (
            gaps.pop(best_fit_index)[1]
            if best_fit_index < len(gaps)
            else len(sequence_lengths)
        )
        place_piece(piece, sequence)
        insort(gaps, (capacity - sequence_lengths[sequence], sequence))
    return placements


def tokenize_into_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def check_fill_ratio(placements, capacity) -> float:
    """Assert that sequences are contiguous and within capacity, and return the fraction of capacity used."""
    sequences = defaultdict(list)
    for sequence, offset, length in placements:
        sequences[sequence].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return sum(length for _, _, length in placements) / (capacity * len(sequences))


@settings(deadline=None, max_examples=400)
@example(texts=["end\n\n", "next"])
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_ids, offsets = Encoder(path.read_text()).encode(
        pa.array(["Mixed  Case.", None])
    )
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(str(path))
        .encode("Mixed  Case.", add_special_tokens=False)
        .ids
    )
    assert offsets.tolist() == [0, len(token_ids), len(token_ids)]


def test_large_pieces_are_paired_and_small_pieces_use_best_fit():
    placements = reference_pack_pieces([60, 35, 38, 70, 30, 2, 33], 100)
    assert placements == [(1, 0), (2, 0), (1, 60), (0, 0), (0, 70), (1, 98), (2, 35)]


@settings(deadline=None, max_examples=500)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)), st.integers(30, 70))
def test_plan_from_length_counts_matches_reference_packing(length_counts, capacity):
    lengths = list(Counter(length_counts).elements())
    expected = [
        (length, *placement)
        for length, placement in zip(
            lengths, reference_pack_pieces(lengths, capacity), strict=True
        )
    ]
    planned = {}
    for run in plan_sequences(length_counts, capacity):
        for n in range(run.n_pieces):
            sequence, slot = divmod(n, run.per_sequence)
            placement = (
                run.first_sequence + sequence,
                run.first_offset + slot * run.length,
            )
            planned[run.length, run.first_rank + n] = run.length, *placement
    assert set(planned) == {
        (length, rank)
        for length, count in length_counts.items()
        for rank in range(count)
    }
    assert sorted(planned.values()) == sorted(expected)


def test_sharding_does_not_increase_sequence_count(spark):
    docs_df = make_dataframe(
        spark, [(n, "a" + " a" * (n % 7)) for n in range(400)], DOCUMENTS_SCHEMA
    )
    pieces_df = pack_documents(docs_df, standard_tokenizer(), 64, shard_documents=10)
    placements = pieces_df.select("sequence_id", "offset", "length").collect()
    min_sequences = -(-sum(placement.length for placement in placements) // 64)
    assert len(placements) == 400 and check_fill_ratio(placements, 64) > 0.97
    assert {placement.sequence_id for placement in placements} == set(
        range(min_sequences)
    )


def test_handles_edge_case_long_and_duplicate_documents_across_shards(spark, tokenizer):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        "a" + " a" * 62,
        "a" + " a" * 63,
    ]
    rows = list(
        enumerate(texts + [generate_prose(rng, rng.randint(1, 40)) for _ in range(300)])
    )
    rows += [rows[20], rows[20], (None, "no id")]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    pieces_df = pack_documents(
        docs_df, standard_tokenizer(), 64, shard_documents=100
    ).cache()
    assert_rows_equal(
        pieces_df.drop("sequence_id", "offset"),
        tokenize_into_pieces(tokenizer, rows, 64),
    )
    assert (
        check_fill_ratio(
            pieces_df.select("sequence_id", "offset", "length").collect(), 64
        )
        > 0.98
    )
    assert_rows_equal(
        pack_documents(
            docs_df.repartition(3), standard_tokenizer(), 64, shard_documents=100
        ),
        collect_sorted_rows(pieces_df),
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces_df.collect()
    )
    pieces_df.unpersist()


def test_packing_is_unchanged_when_shards_share_a_task(spark, monkeypatch):
    rng = random.Random(1)
    docs_df = make_dataframe(
        spark,
        [(n, generate_prose(rng, rng.randint(1, 60))) for n in range(200)],
        DOCUMENTS_SCHEMA,
    )
    multi_task_rows = collect_sorted_rows(
        pack_documents(docs_df, standard_tokenizer(), 64, shard_documents=25)
    )
    monkeypatch.setattr("wordmill.llm.packing._TASKS_PER_CORE", 0)
    single_task_df = pack_documents(
        docs_df, standard_tokenizer(), 64, shard_documents=25
    )
    assert single_task_df.select(spark_partition_id()).distinct().count() == 1
    assert_rows_equal(single_task_df, multi_task_rows)


def test_empty_table(spark):
    assert pack_documents(
        make_dataframe(spark, [], DOCUMENTS_SCHEMA), standard_tokenizer()
    ).isEmpty()


def test_sequence_packing_query_matches_reference(spark, data_root, tokenizer):
    rows = collect_sorted_rows(
        pq.read_table(
            f"{data_root}/sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    pieces = collect_sorted_rows(sequence_packing(spark, f"{data_root}/sf0.01"))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in tokenize_into_pieces(tokenizer, rows, 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        check_fill_ratio([(piece[5], piece[6], piece[3]) for piece in pieces], 2048)
        > 0.995
    )
