"""Count each link within clusters of near-duplicate vectors once, using angular bounds to skip pairwise comparisons."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from wordmill.llm.batches import to_padded_matrix, find_run_starts, rebatch_by_key
from wordmill.llm.components import find_component_roots
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize

LINKS_SCHEMA = "node long, n_links long, root long"

# Well above the floating-point error of a cosine similarity.
_TOLERANCE = 1e-9
_STRIP_ROWS = 256


def find_cluster_links(
    members: DataFrame, cluster_centres: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Find the exact similarity links within each cluster, returned as partial link counts and component roots.

    ``members`` has ``node, crowd, vector, copies``, and ``cluster_centres`` has the ``centre`` of each cluster
    (``crowd``). *Core* members lie within half the threshold angle of the centre, so all core pairs are linked and one
    aggregation counts them. The other members are compared with the whole cluster using tiled dense matrix products.
    """

    @arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            (normalize_vectors(vectors) * normalize_vectors(centres)).sum(axis=1)
        )

    is_core = (
        cosine_similarity("vector", "centre")
        >= math.cos(math.acos(threshold) / 2) + _TOLERANCE
    )
    with_centres = lookup(
        members, cluster_centres, ["crowd"], "inner", salt_by=["node"]
    )
    members = materialize(
        with_centres.withColumn("is_core", is_core).drop("centre"), "crowds"
    )
    cluster_stats = members.groupBy("crowd").agg(
        expr("count_if(is_core) AS n_inside"),
        expr("count_if(NOT is_core) AS n_outside"),
        expr("sum(copies) FILTER (WHERE is_core) AS core_copies"),
        expr("min(node) FILTER (WHERE is_core) AS core_root"),
    )
    members = lookup(
        members,
        materialize(cluster_stats, "cores"),
        ["crowd"],
        "inner",
        salt_by=["node"],
    )
    core_links = members.filter("is_core").selectExpr(
        "node", "core_copies - copies AS n_links", "core_root AS root"
    )
    tiles = with_tiles(members, "crowd", col("is_core"), block_size)
    tiles = partition_by_tile(tiles.select("tile", "side", "node", "vector", "copies"))
    return core_links.union(
        tiles.mapInArrow(partial(_compare_tiles, threshold=threshold), LINKS_SCHEMA)
    )


def with_tiles(
    nodes: DataFrame, key: str, is_core: Column, block_size: int
) -> DataFrame:
    """Replicate each node to every ``tile`` needed to compare it with the other nodes that share its ``key``.

    Each key's ``n_inside`` core nodes and ``n_outside`` other nodes are hashed into blocks. A tile is either a single
    block (``side`` 0) or a pair of blocks (sides -1 and 1). Core nodes are never compared with each other.
    """
    n_inner, n_outer = (
        ceil(col(count_col) / block_size) for count_col in ("n_inside", "n_outside")
    )
    block = when(is_core, n_outer + pmod(xxhash64("node"), n_inner)).otherwise(
        pmod(xxhash64("node"), n_outer)
    )
    n_tiles = when(is_core, n_outer).otherwise(n_outer + n_inner)
    other_block = col("other")
    exploded = nodes.filter(n_tiles > 0).withColumn(
        "other", explode(sequence(lit(0).cast("long"), n_tiles - 1))
    )
    tile = xxhash64(key, least(block, other_block), greatest(block, other_block))
    return exploded.withColumns(
        {"tile": tile, "side": signum(block - other_block).cast("byte")}
    ).drop("other")


def partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "side")


def rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two to avoid overflow or underflow when squaring."""
    matrix = to_padded_matrix(
        vectors, int(vectors.value_lengths().to_numpy().max())
    ).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        for start, end in pairwise(
            [*find_run_starts(tiles["tile"].to_numpy()).tolist(), len(tiles)]
        ):
            yield _compare_tile(tiles[start:end], threshold)


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    unit_vectors = normalize_vectors(tile["vector"])
    copies = tile["copies"].to_numpy().astype(np.float64)
    n_left = int(np.count_nonzero(tile["side"].to_numpy() <= 0))
    is_diagonal = tile["side"][0].as_py() == 0
    n_links = np.zeros(len(tile))
    roots = np.arange(len(tile))
    for start in range(0, n_left, _STRIP_ROWS):
        left = slice(start, min(start + _STRIP_ROWS, n_left))
        right = slice(start if is_diagonal else n_left, None)
        linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
        linked = np.triu(linked, 1) if is_diagonal else linked
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        # Merge one link per row at a time: most remaining links then fall within a component and can be skipped.
        while (linked := linked & (roots[left, None] != roots[right])).any():
            rows = linked.any(axis=1)
            roots = find_component_roots(
                len(tile), roots[left][rows], roots[right][linked.argmax(axis=1)[rows]]
            )[roots]
    columns = {
        "node": tile["node"],
        "n_links": n_links.astype(np.int64),
        "root": tile["node"].take(roots),
    }
    return pa.record_batch(columns).filter(n_links > 0)
