import random
import string
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows_equal, make_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_components import reference_components
from wordmill.llm.queries import simhash_dedup
from wordmill.llm.simhash import (
    build_tree,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    iter_candidate_leaves,
)

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWER_TABLE))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def reference_simhash_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    doc_ids = [doc_id for doc_id, _ in rows]
    group_ids = reference_components(
        doc_ids,
        [
            (doc_ids[left], doc_ids[right])
            for left, right in find_close_pairs(fingerprints)
        ],
    )
    return [
        (doc_id, fingerprint, group_ids[doc_id])
        for doc_id, fingerprint in zip(doc_ids, fingerprints, strict=True)
    ]


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_text = generate_prose(rng, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        generate_prose(rng, 60_000),
        base_text,
        base_text.upper(),
        *(f"{base_text} {n}" for n in range(40)),
    ]
    rows = list(enumerate(texts + [generate_prose(rng, 50) for _ in range(30)]))
    return [*rows, rows[-1], rows[9]]


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_sharded_trees_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(1500)] + [
        rng.getrandbits(20) for _ in range(1000)
    ]
    for _ in range(1500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    nodes = fingerprints.view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        make_dataframe(spark, zip(nodes), "node bigint"), max_distance, shard_rows=500
    ).collect()
    expected_edges = [
        (nodes[left], nodes[right])
        for left, right in find_close_pairs(fingerprints, max_distance)
    ]
    assert reference_components(nodes, edges) == reference_components(
        nodes, expected_edges
    )


def test_triangle_inequality_prunes_most_comparisons():
    fingerprints = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    )
    tree = build_tree(fingerprints, 0xFFFF_FFFF, 3, 64, count())
    n_comparisons = sum(
        len(leaf.members) * len(active_queries)
        for leaf, active_queries, _ in iter_candidate_leaves(tree, fingerprints, True)
    )
    assert n_comparisons < 0.02 * len(fingerprints) ** 2


def test_handles_edge_case_long_and_duplicate_documents(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(
            make_dataframe(spark, [*make_corpus(), (None, "ONE")], DOCUMENTS_SCHEMA)
        )
    )
    expected = [
        *reference_simhash_clusters(make_corpus()),
        (None, reference_simhash("one"), 3),
    ]
    assert_rows_equal(
        groups_df,
        [
            (doc_id, (fingerprint + 2**63) % 2**64 - 2**63, group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_corpus(), DOCUMENTS_SCHEMA)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {
            make_corpus()[group_id]
            for _, _, group_id in reference_simhash_clusters(make_corpus())
        },
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_dataframe(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_simhash_dedup_query_matches_reference(spark, data_root):
    rows = collect_sorted_rows(
        pq.read_table(
            f"{data_root}/sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_simhash_clusters(rows)
    ]
    assert_rows_equal(simhash_dedup(spark, f"{data_root}/sf0.01"), expected)
