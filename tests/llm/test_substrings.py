import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from wordmill.llm.queries import substring_dedup
from wordmill.llm.substrings import (
    buckets_per_group,
    find_common_super_kmers,
    group_equal_windows,
    find_hot_minimisers,
    make_parcels,
    remove_repeated_passages,
)


def reference_dedup_substrings(rows, window_size):
    def enumerate_windows(words):
        return enumerate(
            tuple(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in enumerate_windows(split_words(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, window in enumerate_windows(words)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def generate_overlapping_rows(seed):
    rng = random.Random(seed)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[1000:200_000],
        "ha " * 500,
        "ha " * 14,
        passage.replace(" ", "\n\t"),
    ]
    texts += [
        f"{generate_prose(rng, rng.randint(0, 20))} {passage[: rng.randint(0, 400)]} {generate_prose(rng, 9)}"
        for _ in range(150)
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(150)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -7))
    return [*rows, rows[30], rows[31], (rows[32][0], passage), (None, passage)]


@pytest.mark.parametrize("size", [2, 13])
def test_dedup_handles_shared_passages_hot_phrases_and_edge_cases(spark, size):
    rows = generate_overlapping_rows(size)
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA)), size
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        reference_dedup_substrings(rows, size),
    )


@pytest.mark.parametrize("bucket_bytes", [200, 8000])
def test_bucket_grouping_does_not_change_result(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr("wordmill.llm.substrings._FEWEST_DEPOTS", 1)
    rows = generate_overlapping_rows(bucket_bytes)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        deduped_df = remove_repeated_passages(
            make_dataframe(spark, rows, DOCUMENTS_SCHEMA), bucket_bytes=bucket_bytes
        )
    assert_rows_equal(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        reference_dedup_substrings(rows, 13),
    )


def test_bucket_grouping_keeps_shuffle_size_stable_as_bucket_count_grows(data_root):
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet")
    zeros = np.zeros(len(docs), np.int64)
    texts = pa.table(
        {"id": docs["doc_id"], "high": zeros, "low": zeros, "text": docs["text"]}
    ).combine_chunks()
    empty_common_kmers = pa.table({"words": pa.array([], pa.binary()), "id": zeros[:0]})

    def measure_shuffle_bytes(n_buckets, group_size):
        batches = make_parcels(
            texts.to_batches(), 13, zeros[:0], empty_common_kmers, n_buckets, group_size
        )
        return sum(batch.nbytes for batch in batches)

    few_buckets_bytes, many_buckets_bytes = (
        measure_shuffle_bytes(n_buckets, buckets_per_group(n_buckets, cores=64))
        for n_buckets in (800, 200_000)
    )
    assert (
        many_buckets_bytes
        < 1.05 * few_buckets_bytes
        < 0.75 * measure_shuffle_bytes(200_000, group_size=1)
    )


def test_reports_removed_spans_and_keeps_repeats_within_one_document(spark):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, ["a b c a b c", "x a b c y y c a b"]), 3
    ).orderBy("doc_id")
    assert [(row.kept_text, row.removed_spans) for row in deduped_df.collect()] == [
        ("a b c a b c", []),
        ("x y y", [(1, 4), (6, 9)]),
    ]


def test_phrase_in_every_document_yields_hot_minimiser(spark):
    rng = random.Random(0)
    random_texts = [generate_prose(rng, 50) for _ in range(100)]
    assert len(find_hot_minimisers(make_documents_df(spark, random_texts), 13, 8)) == 0
    assert (
        len(
            find_hot_minimisers(
                make_documents_df(spark, [text + " ha" * 50 for text in random_texts]),
                13,
                8,
            )
        )
        == 1
    )


def test_common_window_is_shuffled_only_up_to_its_first_sampled_id(spark):
    docs_df = make_documents_df(
        spark, ["ha " * (12 + 32 * (n % 5 + 1)) for n in range(1000)]
    )
    texts_df = docs_df.selectExpr("doc_id AS id", "0L AS high", "0L AS low", "text")
    sample_df = texts_df.filter("id % 100 = 7")
    hot_minimisers = find_hot_minimisers(sample_df, 13, 8)
    batches = make_parcels(
        texts_df.toArrow().to_batches(1),
        13,
        hot_minimisers,
        find_common_super_kmers(sample_df, 13, hot_minimisers),
        8,
    )
    shuffled_words = [
        zstandard.decompress(words)
        for batch in batches
        for words in batch["words"].to_pylist()
    ]
    assert b"".join(shuffled_words) == b"ha " * 44 * sum(n % 5 + 1 for n in range(8))


def test_distinguishes_windows_with_hash_collisions():
    codes = np.array([1, 2, 1, 2, 3], np.int32)
    order, group_ids = group_equal_windows(codes, np.arange(4), 2, multiplier=0)
    group_by_window = dict(zip(order.tolist(), group_ids.tolist(), strict=True))
    assert (
        group_by_window[0] == group_by_window[2]
        and len(set(group_by_window.values())) == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(
        make_dataframe(spark, [], DOCUMENTS_SCHEMA)
    ).isEmpty()


def test_substring_dedup_query_matches_reference(spark, data_root):
    rows = collect_sorted_rows(
        pq.read_table(
            f"{data_root}/sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_dedup_substrings(rows, 13)
    ]
    assert_rows_equal(substring_dedup(spark, f"{data_root}/sf0.01"), expected)
