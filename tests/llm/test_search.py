import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, make_dataframe
from tests.llm.corpora import with_conflicting_columns
from wordmill.llm.queries import top_k_search
from wordmill.llm.search import Box, Euclidean, Regions, iter_candidate_leaves, top_k

INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def inner_product(left, right):
    return sum(x * y for x, y in zip(left, right, strict=False))


def negated_distance(left, right):
    return -sum((x - y) ** 2 for x, y in zip(left, right, strict=True))


def reference_top_k(rows, queries, k, score_fn=inner_product):
    for query_id, query in queries:
        ranked = sorted(
            (-score_fn(query, vector), row_id)
            for row_id, vector in rows
            if row_id != query_id
        )
        yield from (
            (query_id, rank, row_id, -negated_score)
            for rank, (negated_score, row_id) in enumerate(ranked[:k], 1)
        )


def test_handles_ties_and_duplicates_across_shards(spark):
    vectors = (
        np.random.default_rng(0).integers(-2, 3, (400, 4)).tolist()
        + [[2, 2, 2, 2]] * 200
    )
    rows = list(enumerate(vectors, -50))
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, rows + rows[:9], INTEGER_VECTORS_SCHEMA)
    )
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), 5, shard_rows=60, leaf_rows=4
    )
    assert_rows_equal(result_df, reference_top_k(rows, rows[::25], 5))


def test_euclidean_search_on_doubles_excludes_invalid_rows(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(300, 3)).tolist()))
    invalid_rows = [
        (400, None),
        (410, [0.0, None, 0.0]),
        (420, [math.nan] * 3),
        (430, [-math.inf] * 3),
        (None, [0.0] * 3),
    ]
    vectors_df = make_dataframe(spark, rows + invalid_rows, DOUBLE_VECTORS_SCHEMA)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        3,
        metric="euclidean",
        leaf_rows=8,
    )
    assert_rows_equal(result_df, reference_top_k(rows, rows[::10], 3, negated_distance))


def test_handles_few_candidates_ragged_vectors_and_scores_beyond_double_precision(
    spark,
):
    rows = [(1, [2**31 + 1, 1]), (2, [2**31 + 1]), (3, [2**31 + 1, 1, 7]), (4, [])]
    vectors_df = make_dataframe(spark, rows, INTEGER_VECTORS_SCHEMA)
    assert_rows_equal(top_k(vectors_df, vectors_df, 5), reference_top_k(rows, rows, 5))


def test_empty_table(spark):
    assert top_k(
        make_dataframe(spark, [], INTEGER_VECTORS_SCHEMA),
        make_dataframe(spark, [(1, [1])], INTEGER_VECTORS_SCHEMA),
        5,
    ).isEmpty()


def test_kth_score_lower_bound_prunes_most_leaves():
    points = np.random.default_rng(2).uniform(size=(4096, 2))
    root = Box.around(points, np.arange(len(points)), 16)
    lower_bound = np.sort(Euclidean.scores(points[:1], points)[0])[-5:-4]
    assert len(list(root.leaves())) == 256
    assert (
        1
        <= len(list(iter_candidate_leaves(root, points[:1], lower_bound, Euclidean)))
        <= 5
    )


def test_queries_prune_shards_of_other_clusters(spark):
    rng = np.random.default_rng(3)
    points = 20 * rng.normal(size=(16, 8))[rng.integers(16, size=3200)] + rng.normal(
        size=(3200, 8)
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = make_dataframe(spark, rows, DOUBLE_VECTORS_SCHEMA)
    queries = points[::50]
    regions = Regions.of(
        vectors_df.toDF("id", "vector"),
        len(rows),
        n_regions=32,
        width=8,
        shard_rows=100,
    )
    lower_bounds = np.sort(Euclidean.scores(queries, points))[:, -6].tolist()
    n_probes = sum(
        len(shards) * len(active_queries)
        for shards, active_queries in regions.worth_visiting(
            queries, lower_bounds, Euclidean
        )
    )
    assert regions.first_shards[-1] >= 32 and n_probes < 5 * len(queries)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        metric="euclidean",
        shard_rows=100,
        leaf_rows=16,
    )
    assert_rows_equal(result_df, reference_top_k(rows, rows[::50], 5, negated_distance))


def test_top_k_search_query_matches_reference(spark, data_root):
    records = pq.read_table(f"{data_root}/sf0.01/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in records
    ]
    expected = reference_top_k(rows, [row for row in rows if row[0] % 50 == 0], 5)
    assert_rows_equal(top_k_search(spark, f"{data_root}/sf0.01"), expected)


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="metric"):
        top_k(
            make_dataframe(spark, [], INTEGER_VECTORS_SCHEMA),
            make_dataframe(spark, [], INTEGER_VECTORS_SCHEMA),
            5,
            metric="manhattan",
        )
