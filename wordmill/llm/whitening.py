"""PCA whitening of embeddings with MLlib's distributed block matrices.

MLlib partitions a matrix multiplication by the block grid of its result. The scatter matrix is a single block and
the projected rows are a single column of blocks, so the first product would run as one task and the second as few.
The row blocks are therefore arranged so that both results are square grids, which balances the work across tasks.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    size,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from wordmill.llm.batches import to_padded_matrix, lengths_to_offsets, rebatch
from wordmill.llm.columns import is_finite_vector, unwrap_rows, wrap_rows
from wordmill.runtime.joins import broadcast_if_small
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import SharedPath, materialize

VALUES_PER_BLOCK = 2**17
# MLlib collects a product's block indexes on the driver, so larger matrices are multiplied in slabs of this size.
BLOCKS_PER_PRODUCT = 2**18

_BLOCK_SCHEMA = "ordinal long, height int, width int, sums array<double>, values binary"
_PRODUCT_SCHEMA = "block long, vector array<array<double>>"
# Type code of a dense matrix in MLlib's MatrixUDT.
_DENSE = 1
_EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class RowBlocks:
    """A DataFrame's vectors, materialized as indexed row blocks along with the other columns."""

    table: DataFrame
    vector_column: str
    n_rows: int
    height: int
    sums: np.ndarray
    """The sum of each dimension."""
    task_offsets: np.ndarray
    """The index of the first block written by each task, followed by the total block count."""
    blocks_per_product: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        vector_column: str = "embedding",
        *,
        values_per_block: int = VALUES_PER_BLOCK,
        blocks_per_product: int = BLOCKS_PER_PRODUCT,
    ) -> "RowBlocks":
        """Build row blocks in one scan of the input, without a shuffle. See :func:`whiten` for which rows are kept."""
        spark = vectors.sparkSession
        vector = col(vector_column).cast("array<double>")
        ship_package(spark)
        rows = wrap_rows(vectors.where(is_finite_vector(vector)), vector=vector)
        rows = rows.withColumn("row", col("row").withField(vector_column, lit(False)))
        schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
            "rows", ArrayType(rows.schema["row"].dataType)
        )
        blocks = rows.mapInArrow(
            partial(_split_into_blocks, n_values=values_per_block), schema
        )
        stored = materialize(blocks.withColumn("task", spark_partition_id()), "blocks")

        task_stats = (
            stored.groupBy("task")
            .agg(count("*"), F.sum("height"), F.max("height"))
            .collect()
        )
        tasks, n_blocks, n_rows, heights = (
            np.array(task_stats, np.int64).reshape(-1, 4).T
        )
        offsets = lengths_to_offsets(np.bincount(tasks, n_blocks))
        first_blocks = spark.createDataFrame(
            pa.table({"task": tasks, "first_block": offsets[tasks]})
        )
        indexed = stored.join(broadcast_if_small(first_blocks), "task")
        indexed = indexed.withColumn("block", expr("first_block + ordinal"))
        dimension_sums = sorted(
            stored.select(posexplode("sums")).groupBy("pos").sum("col").collect()
        )
        sums = np.array([total for _, total in dimension_sums])
        height = int(heights.max(initial=0))
        return cls(
            indexed,
            vector_column,
            int(n_rows.sum()),
            height,
            sums,
            offsets,
            blocks_per_product,
        )

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n_rows, 1)

    def covariance(self) -> np.ndarray:
        """Compute the population covariance: the scatter matrix of the centred rows divided by the row count.

        Block ``b`` is placed in row ``b`` of two matrices, with column indexes that cycle through a square grid.
        ``left.T @ right`` then has a partial scatter matrix in each grid cell, and ``treeReduce`` sums them.
        """
        scatter = np.zeros((len(self.sums), len(self.sums)))
        block = col("block")
        for slab, n_blocks in self._slabs():
            side = math.ceil(math.sqrt(slab.rdd.getNumPartitions()))
            left = self._centred(slab, self.mean, block, block % side, (n_blocks, side))
            right = self._centred(
                slab, self.mean, block, floor(block / side) % side, (n_blocks, side)
            )
            scatter += (
                left.transpose()
                .multiply(right)
                .blocks.values()
                .map(DenseMatrix.toArray)
                .treeReduce(add)
            )
        return scatter / max(self.n_rows, 1)

    def project(self, mean: np.ndarray, matrix: np.ndarray) -> DataFrame:
        """Return the rows with each vector replaced by ``(vector - mean) @ matrix``.

        The blocks are arranged in a square grid and multiplied by a block-diagonal matrix of copies of ``matrix``.
        """
        if len(self.sums) > len(mean):
            raise ValueError(
                f"Vectors of {len(self.sums)} dimensions do not fit a matrix for {len(mean)}"
            )
        if not (self.n_rows and matrix.size):
            rows = self.table.select(explode("rows").alias("row"))
            return unwrap_rows(
                rows, **{self.vector_column: array().cast("array<double>")}
            )
        spark, projected = self.table.sparkSession, []
        projection = DenseMatrix(*matrix.shape, matrix.ravel(), isTransposed=True)
        for slab, n_blocks in self._slabs():
            side = math.ceil(math.sqrt(n_blocks))
            grid = self._centred(
                slab,
                mean,
                floor(col("block") / side),
                col("block") % side,
                (side, side),
            )
            diagonal_blocks = spark.sparkContext.range(side, numSlices=1).map(
                lambda i: ((i, i), projection)
            )
            diagonal = BlockMatrix(
                diagonal_blocks,
                *matrix.shape,
                side * len(matrix),
                side * matrix.shape[1],
            )
            product = grid.multiply(diagonal).blocks
            vectors = spark.createDataFrame(
                product.map(partial(_block_to_lists, side=side)),
                _PRODUCT_SCHEMA,
                verifySchema=False,
            )
            joined = slab.selectExpr("block", "rows AS row").join(vectors, "block")
            joined = joined.withColumn("vector", F.slice("vector", 1, size("row")))
            projected.append(joined.select(inline(arrays_zip("row", "vector"))))
        return unwrap_rows(
            reduce(DataFrame.union, projected), **{self.vector_column: col("vector")}
        )

    def _slabs(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield each slab (a range of blocks, reindexed from 0) and its size. The task filter enables file skipping."""
        for first in range(0, self.task_offsets[-1], self.blocks_per_product):
            last = min(first + self.blocks_per_product, int(self.task_offsets[-1])) - 1
            tasks = np.searchsorted(self.task_offsets, [first, last], "right") - 1
            slab = self.table.where(
                col("task").between(*tasks.tolist()) & col("block").between(first, last)
            )
            yield slab.withColumn("block", col("block") - first), last - first + 1

    def _centred(
        self,
        slab: DataFrame,
        mean: np.ndarray,
        i: Column,
        j: Column,
        grid: tuple[int, int],
    ) -> BlockMatrix:
        """Build a block matrix from the slab's mean-centred blocks, placing each at row ``i`` and column ``j``."""
        placed = slab.select(
            struct(i.alias("i"), j.alias("j")).alias("place"),
            "height",
            "width",
            "values",
        )
        schema = StructType(
            [placed.schema["place"], StructField("matrix", MatrixUDT())]
        )
        blocks = placed.mapInArrow(
            partial(_centre_blocks, mean=mean, height=self.height), schema
        )
        # Equivalent to passing an RDD to the constructor, but avoids pickling the blocks element by element.
        shape = (self.height, len(mean))
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", blocks, *shape, *map(mul, shape, grid)),
            *shape,
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted transform. Components are unit eigenvectors in descending variance order, largest entry positive."""

    mean: np.ndarray
    components: np.ndarray
    """One column per component."""
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, blocks: RowBlocks, n_components: int | None = None) -> "Whitening":
        """Fit the top ``n_components`` (all by default), excluding any whose variance is within rounding error."""
        if n_components is not None and n_components < 1:
            raise ValueError("n_components must be at least 1")
        covariance = blocks.covariance()
        mean = blocks.mean
        if not np.isfinite(covariance).all():
            raise OverflowError(
                "The vectors' covariance is too large for double precision"
            )
        variances, components = np.linalg.eigh(covariance)
        # The tolerance covers error from the eigensolver and from subtracting a rounded mean.
        tol = len(mean) * (
            _EPSILON * variances.max(initial=0)
            + (1024 * _EPSILON * np.abs(mean).max(initial=0)) ** 2
        )
        top_indexes = np.flatnonzero(variances > tol)[::-1][:n_components]
        signs = [
            np.sign(component[np.abs(component).argmax()])
            for component in components.T[top_indexes]
        ]
        return cls(
            mean,
            components[:, top_indexes] * signs,
            variances[top_indexes],
            float(np.trace(covariance)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(self, blocks: RowBlocks) -> DataFrame:
        """Whiten the training vectors, or any other vectors with at most as many dimensions."""
        return blocks.project(self.mean, self.components / np.sqrt(self.variances))

    def save(self, spark: SparkSession, path: str) -> None:
        """Serialize the transform losslessly to a new file on shared storage."""
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        SharedPath(spark, path).publish(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved transform to project new vectors and search queries into the same whitened space."""
        saved = np.load(io.BytesIO(SharedPath(spark, path).read_bytes()))
        return cls(
            saved["mean"],
            saved["components"],
            saved["variances"],
            float(saved["total_variance"]),
        )


def whiten(
    vectors: DataFrame,
    n_components: int | None = None,
    *,
    vector_column: str = "embedding",
) -> DataFrame:
    """Replace each vector with its principal components, which have mean 0, variance 1 and no correlation.

    The fit uses all rows, including duplicates; ids are ignored and other columns pass through. Rows whose vector
    is null or has a null or non-finite entry are dropped. Shorter vectors are zero-padded. Zero-variance
    components are dropped, so if all vectors are identical they all become empty; the choice among components of
    equal variance is arbitrary. Empty input returns no rows. The driver holds one square matrix of the vectors'
    dimension and a few statistics per task.
    """
    blocks = RowBlocks.of(vectors, vector_column)
    return Whitening.fit(blocks, n_components).apply(blocks)


def identity_error(whitened: DataFrame, vector_column: str = "embedding") -> float:
    """Return the maximum absolute difference between the vectors' covariance and the identity matrix."""
    covariance = RowBlocks.of(
        whitened.select(vector_column), vector_column
    ).covariance()
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], n_values: int
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    height = max(n_values // _vector_width(first_batch), 1)
    for ordinal, batch in enumerate(rebatch(chain([first_batch], batches), height)):
        values = to_padded_matrix(batch["vector"], _vector_width(batch))
        yield pa.record_batch(
            {
                "ordinal": [ordinal],
                "height": pa.array(values.shape[:1], pa.int32()),
                "width": pa.array(values.shape[1:], pa.int32()),
                "sums": [np.asfortranarray(values).sum(axis=0)],
                "values": [values.tobytes()],
                "rows": pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
            }
        )


def _vector_width(batch: pa.RecordBatch) -> int:
    return int(batch["vector"].value_lengths().to_numpy().max(initial=1))


def _centre_blocks(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray, height: int
) -> Iterator[pa.RecordBatch]:
    """Convert blocks to centred dense matrices. Short blocks are padded with zero rows, which do not affect products."""
    matrix_type = to_arrow_type(MatrixUDT.sqlType())
    header = pa.array(
        [
            {
                "type": _DENSE,
                "numRows": height,
                "numCols": len(mean),
                "isTransposed": True,
            }
        ],
        matrix_type,
    )
    for block in rebatch(batches, 1):
        n_rows, width = (block[name][0].as_py() for name in ("height", "width"))
        values = np.zeros((height, len(mean)))
        values[:n_rows, :width] = np.frombuffer(block["values"][0].as_buffer()).reshape(
            n_rows, width
        )
        values[:n_rows] -= mean
        entries = pa.ListArray.from_arrays(
            [0, values.size], values.ravel(), matrix_type.field("values").type
        )
        arrays = [
            entries if field.name == "values" else header.field(field.name)
            for field in matrix_type
        ]
        yield pa.record_batch(
            {
                "place": block["place"],
                "matrix": pa.StructArray.from_arrays(arrays, fields=matrix_type),
            }
        )


def _block_to_lists(
    placed: tuple[tuple[int, int], DenseMatrix], side: int
) -> tuple[int, list[list[float]]]:
    (row, column), block = placed
    return row * side + column, block.toArray().tolist()
