import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from tests.helpers import assert_rows_equal, make_dataframe, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from wordmill.llm.queries import embedding_whitening
from wordmill.llm.whitening import RowBlocks, Whitening, whiten

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and explained variance ratios, computed by singular value decomposition."""
    u, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (u * signs * math.sqrt(len(vectors)))[:, :n_components], variance_ratios[
        :n_components
    ]


def collect_sorted_vectors(df) -> np.ndarray:
    return np.array(
        [
            vector
            for _, vector in sorted(
                collect_sorted_rows(df.select("vec_id", "embedding"))
            )
        ]
    )


def test_batched_block_multiplication_is_accurate_with_large_mean(spark, monkeypatch):
    def multiply_spy(left, right, original_multiply=BlockMatrix.multiply):
        product = original_multiply(left, right)
        blocks_per_partition.append(product.blocks.glom().map(len).collect())
        return product

    rng = np.random.default_rng(0)
    blocks_per_partition = []
    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    vectors = rng.normal(size=(700, 5)) @ rng.normal(size=(5, 5)) + 1e8
    vectors[:230] = vectors[0]
    vectors_df = make_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    ).repartition(4)
    blocks = RowBlocks.of(vectors_df, values_per_block=50, blocks_per_product=36)
    whitening = Whitening.fit(blocks, 3)
    expected, variance_ratios = reference_whitening(vectors, 3)
    np.testing.assert_allclose(
        collect_sorted_vectors(whitening.apply(blocks)), expected, atol=1e-5
    )
    np.testing.assert_allclose(whitening.explained, variance_ratios, rtol=1e-7)
    assert len(blocks_per_partition) == 4 and all(
        4 * max(counts) <= sum(counts) for counts in blocks_per_partition
    )


def test_handles_invalid_duplicate_and_rank_deficient_input(spark):
    valid_rows = [
        (1, [1.0, 0.0, 0.0]),
        (2, [0.0, 2.0]),
        (3, []),
        (4, [5.0, 1.0, 0.0]),
        (4, [5.0, 1.0, 0.0]),
    ]
    invalid_rows = [(5, None), (6, [1.0, None]), (7, [math.nan]), (None, [math.inf])]
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    blocks = RowBlocks.of(vectors_df)
    whitening = Whitening.fit(blocks)
    whitened_df = whitening.apply(blocks)
    assert whitened_df.dtypes == vectors_df.dtypes
    expected, _ = reference_whitening(
        np.array([[1, 0], [0, 2], [0, 0], [5, 1], [5, 1]], float), 2
    )
    np.testing.assert_allclose(
        collect_sorted_vectors(whitened_df), expected, atol=1e-12
    )

    (unseen_row,) = whitening.apply(
        RowBlocks.of(make_dataframe(spark, [(None, [0.0, 2.0])], VECTORS_SCHEMA))
    ).collect()
    assert unseen_row.vec_id is None and unseen_row.embedding == pytest.approx(
        expected[1]
    )
    with pytest.raises(ValueError, match="do not fit"):
        whitening.apply(
            RowBlocks.of(make_dataframe(spark, [(1, [0.0] * 4)], VECTORS_SCHEMA))
        )


def test_save_and_load_preserve_fitted_transform(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(40, 3)) * [3, 2, 1]
    path = f"{tmp_path}/whitening.npz"
    vectors_df = make_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    fitted = Whitening.fit(RowBlocks.of(vectors_df), 1)
    fitted.save(spark, path)
    loaded, (expected, variance_ratios) = Whitening.load(
        spark, path
    ), reference_whitening(vectors, 1)
    np.testing.assert_allclose(
        collect_sorted_vectors(
            loaded.apply(RowBlocks.of(vectors_df.filter("vec_id < 5")))
        ),
        expected[:5],
    )
    np.testing.assert_allclose(loaded.explained, variance_ratios)
    with pytest.raises(FileExistsError):
        fitted.save(spark, path)


def test_handles_zero_variance_and_empty_input(spark, tmp_path):
    assert_rows_equal(
        whiten(
            make_dataframe(spark, [(n, [0.1, 0.7]) for n in range(3)], VECTORS_SCHEMA)
        ),
        [(n, []) for n in range(3)],
    )
    make_dataframe(spark, [], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert embedding_whitening(spark, str(tmp_path)).isEmpty()


def test_embedding_whitening_query_matches_reference(spark, data_root):
    rows = sorted(
        collect_sorted_rows(
            pq.read_table(
                f"{data_root}/sf0.01/embeddings.parquet",
                columns=["vec_id", "embedding"],
            )
        )
    )
    quantised = (
        np.floor(1024 * np.array([vector for _, vector in rows])).astype(np.int64)
        + 100_000
    )
    whitened, variance_ratios = reference_whitening(quantised, 8)
    squared_deviations = (
        (len(quantised) * quantised - quantised.sum(axis=0)) ** 2
    ).sum(axis=1)

    result_df = embedding_whitening(spark, f"{data_root}/sf0.01")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    actual_rows = sorted(collect_sorted_rows(result_df))
    expected_ints = [
        (row[0], k, len(rows), deviation)
        for row, deviation in zip(rows, squared_deviations, strict=True)
        for k in range(1, 9)
    ]
    assert [row[:4] for row in actual_rows] == expected_ints
    actual_floats = np.array([row[4:] for row in actual_rows]).reshape(len(rows), 8, 3)
    np.testing.assert_allclose(actual_floats[..., 0], whitened, atol=1e-8)
    np.testing.assert_allclose(
        actual_floats[..., 1], np.tile(variance_ratios, (len(rows), 1)), rtol=1e-9
    )
    assert 0 < actual_floats[..., 2].min() == actual_floats[..., 2].max() < 1e-10
