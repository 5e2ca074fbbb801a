import math

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, make_dataframe, override_spark_conf
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_components import reference_components
from wordmill.llm.hyperplanes import HashTables, find_near_duplicate_vectors
from wordmill.llm.queries import embedding_dedup
from wordmill.runtime.joins import BROADCAST_LIMIT_SETTING

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_near_duplicates(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), strict=True)
    return [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in degrees
    ]


def test_handles_dense_cluster_duplicates_chain_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=16) + 0.25 * rng.normal(size=(200, 16))
    chain = np.array(
        [[math.cos(step / 3), math.sin(step / 3), *[0] * 14] for step in range(12)]
    )
    vectors = np.vstack(
        [
            cluster,
            np.repeat(cluster[:1], 100, axis=0),
            chain,
            1e150 * chain,
            rng.normal(size=(150, 16)),
        ]
    )
    rows = [
        (n, vector, n % 7 // 6)
        for n, vector in enumerate(rng.permutation(vectors).tolist())
    ]
    rows.append(rows[5])
    base_vector = cluster[0].tolist()
    edge_case_vectors = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [*base_vector[1:], None],
        [*base_vector[1:], math.nan],
        [*base_vector[1:], math.inf],
        [*base_vector, 0.0],
    ]
    singleton_rows = [
        (1000 + n, vector, 0) for n, vector in enumerate(edge_case_vectors)
    ] + [(2000, base_vector, None), (2001, base_vector, None)]
    input_df = with_conflicting_columns(
        make_dataframe(spark, [*rows, *singleton_rows, (None, base_vector, 0)], SCHEMA)
    )
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: 0}):
        result_df = find_near_duplicate_vectors(
            input_df, group_column="label", recall=0.999999, block_rows=32
        )
    assert_rows_equal(
        result_df,
        [
            *reference_near_duplicates(rows),
            *((row[0], 0, row[0], True) for row in singleton_rows),
            (None, 0, None, True),
        ],
    )


def test_counts_links_in_overlapping_clusters_across_tiles(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=16) + 0.3 * rng.normal(size=(3, 16))
    vectors = np.vstack(
        [
            centre + rng.uniform(0.02, 0.3, (400, 1)) * rng.normal(size=(400, 16))
            for centre in centres
        ]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, rows, SCHEMA), recall=1 - 1e-9, block_rows=16
    )
    assert_rows_equal(result_df, reference_near_duplicates(rows))


def test_counts_links_in_large_cluster_without_materializing_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            rng.normal(size=32) + 0.05 * rng.normal(size=(50_000, 32)),
            rng.normal(size=(1000, 32)),
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_dataframe(
            spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
        )
    )
    assert_rows_equal(
        result_df.groupBy("n_links", "kept").count(),
        [(49_999, True, 1), (49_999, False, 49_999), (0, True, 1000)],
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_index in range(1000):
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.93 + (1e-9 if pair_index % 2 else -1e-9)
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_index, first.tolist(), 0),
            (2 * pair_index + 1, second.tolist(), 0),
        ]
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, rows, SCHEMA), recall=0.95
    ).selectExpr("vec_id % 4 > 1 AS above", "*")
    assert dict(result_df.groupBy("above").avg("n_links").collect()) == {
        True: pytest.approx(0.95, abs=0.03),
        False: 0,
    }


def test_hash_table_count_grows_with_vector_count_at_fixed_recall():
    n_tables_small, n_tables_large = (
        len(HashTables.design(n_vectors, 0.93, 0.99, 0).masks)
        for n_vectors in (1_000, 10_000_000)
    )
    assert 2 < n_tables_small < n_tables_large


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(
        make_dataframe(spark, [], SCHEMA), group_column="label"
    ).isEmpty()


def test_embedding_dedup_query_matches_reference(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    assert_rows_equal(
        embedding_dedup(spark, f"{data_root}/sf0.1"), reference_near_duplicates(rows)
    )
