"""Find near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity and connected components."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from wordmill.llm.batches import ranges, find_run_starts, rebatch_by_key
from wordmill.llm.columns import is_finite_vector
from wordmill.llm.components import (
    find_component_roots,
    with_components,
    with_component_id,
)
from wordmill.llm.crowds import (
    LINKS_SCHEMA,
    partition_by_tile,
    find_cluster_links,
    rescale_vectors,
    with_tiles,
)
from wordmill.runtime.joins import broadcast_if_small, lookup
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

_SIGNATURE_COLUMNS = ["signs_0", "signs_1", "signs_2", "signs_3"]
_N_PLANES = 64 * len(_SIGNATURE_COLUMNS)
_FEWEST_BITS, _MOST_BITS = 10, 32
_BUCKET_ROWS = 16
_PAIR_BATCH_SIZE = 50_000
# Dense matrix multiplication is much cheaper per pair than bucket comparison, so clusters use larger blocks.
_CLUSTER_BLOCK_FACTOR = 16


@dataclass(frozen=True)
class HashTables:
    """LSH tables, each keyed on the signature bits in its row of ``masks``. ``max_flips`` caps candidate Hamming distance."""

    masks: np.ndarray
    max_flips: int

    @classmethod
    def design(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "HashTables":
        """Choose enough bits to keep buckets small and enough tables to reach ``recall`` for pairs at ``threshold``."""
        n_bits = min(
            max(math.ceil(math.log2(max(n_vectors, 1) / _BUCKET_ROWS)), _FEWEST_BITS),
            _MOST_BITS,
        )
        p_flip = math.acos(threshold) / math.pi
        distances = range(_N_PLANES + 1)
        pmf = np.array(
            [
                math.comb(_N_PLANES, n) * p_flip**n * (1 - p_flip) ** (_N_PLANES - n)
                for n in distances
            ]
        )
        p_collision = np.array(
            [
                math.comb(_N_PLANES - n, n_bits) / math.comb(_N_PLANES, n_bits)
                for n in distances
            ]
        )
        max_flips = int(np.searchsorted(pmf.cumsum(), 1 - (1 - recall) / 100))
        n_tables = next(
            n
            for n in count(2)
            if (pmf * (1 - (1 - p_collision) ** n))[: max_flips + 1].sum() >= recall
        )
        mask_bits = np.random.default_rng(seed).permuted(
            np.tile(np.arange(_N_PLANES) < n_bits, (n_tables, 1)), axis=1
        )
        return cls(np.packbits(mask_bits, axis=1).view(np.int64), max_flips)


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    *,
    group_column: str | None = None,
    recall: float = 0.999,
    block_rows: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` per row, with its degree and the smallest id in its component.

    Two rows with the same ``group_column`` value are linked if they form a candidate pair and their double-precision
    cosine similarity is at least ``threshold``. A pair at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability.

    Identical vectors are deduplicated first. Each distinct vector gets a signature from 256 random hyperplanes
    (Charikar, 2002), and each hash table buckets it by a subset of those bits. Only signatures are replicated to every
    table; full vectors are joined in only for buckets where they have a candidate. Each pair is verified in the first
    table where it collides, so links are counted in place and never materialized. Buckets larger than ``block_rows``
    are split into blocks, and each pair of blocks forms a tile processed by one task.

    A *dense cluster* of more than ``block_rows`` near-duplicates would create a large bucket in every table. Instead,
    its internal links are counted once, exactly, by :func:`wordmill.llm.crowds.find_cluster_links`, and the hash tables
    only compare its members with nodes outside the cluster.

    A row has no links if its id or group is null, or if its vector is null, all zeros, or contains a null or non-finite
    value. Vectors of different lengths are never linked. Duplicate rows link to each other and get identical results.
    Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    ship_package(df.sparkSession)
    vector = col(vector_column)
    group = col(group_column) if group_column else lit(0)
    row_id = col(id_column).cast("long")
    is_valid = (
        row_id.isNotNull()
        & group.isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    df = df.select(
        row_id.alias("vec_id"),
        group.alias("group"),
        when(is_valid, vector).alias("vector"),
    )

    distinct = df.dropna(subset="vector").groupBy("group", "vector")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    hashed = distinct.withColumns(
        {
            "node": monotonically_increasing_id(),
            "signs": _compute_signature(col("vector"), seed),
        }
    )
    nodes = materialize(
        hashed.selectExpr("*", "signs.*", "size(vector) AS length").drop("signs"),
        "vectors",
    )
    max_group_size = nodes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    links = _find_links(
        nodes,
        HashTables.design(max_group_size, threshold, recall, seed),
        threshold,
        block_rows,
    )

    edges = (
        links.selectExpr("root AS source", "node AS target")
        .filter("source != target")
        .distinct()
    )
    members = with_components(
        nodes.drop(*_SIGNATURE_COLUMNS),
        materialize(edges.hint("rebalance", "source"), "links"),
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = with_component_id(members, "first_id").join(degrees, "node", "left")
    results = results.selectExpr(
        "group",
        "vector",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "component_id",
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup(
        df, materialize(results, "judged"), ["group", "vector"], salt_by=["vec_id"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _compute_signature(vector: Column, seed: int) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in _SIGNATURE_COLUMNS))
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        points = rescale_vectors(vectors)
        # Generated in row-major order, so each dimension gets the same coefficients regardless of batch width.
        planes = np.random.default_rng(seed).standard_normal(
            (points.shape[1], _N_PLANES)
        )
        packed = np.packbits(points @ planes > 0, axis=1).view(np.int64)
        return pa.StructArray.from_arrays(list(packed.T), _SIGNATURE_COLUMNS)

    return hash_vectors(vector)


def _find_links(
    nodes: DataFrame, tables: HashTables, threshold: float, block_rows: int
) -> DataFrame:
    """Return the link count (including duplicates) and local ``root`` of each linked ``node``, per tile or cluster."""
    sizes = (
        _explode_buckets(nodes, tables)
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("node").alias("leader"))
    )
    large_buckets = materialize(sizes.filter(col("size") > block_rows), "buckets")
    members = (
        None
        if large_buckets.isEmpty()
        else _find_dense_clusters(nodes, large_buckets, tables, block_rows)
    )
    # Give each unclustered node its own unique cluster id.
    singleton_id = bitwise_not("node")
    if members is None or members.isEmpty():
        layout = large_buckets.selectExpr(
            "bucket", "bigint(NULL) AS inside", "0L AS n_inside", "size AS n_outside"
        )
        links = _find_bucket_links(
            nodes.withColumn("crowd", singleton_id),
            layout,
            tables,
            threshold,
            block_rows,
        )
        return materialize(links, "found")

    labeled_nodes = nodes.join(broadcast_if_small(members), "node", "left").withColumn(
        "crowd", coalesce("crowd", singleton_id)
    )
    cluster_nodes = nodes.join(broadcast_if_small(members), "node")
    cluster_counts = (
        _explode_buckets(cluster_nodes, tables).groupBy("bucket", "crowd").count()
    )
    largest_clusters = cluster_counts.groupBy("bucket").agg(
        F.max(struct("count", "crowd")).alias("largest")
    )
    layout = large_buckets.join(largest_clusters, "bucket", "left").withColumn(
        "n_inside", expr("coalesce(largest.count, 0)")
    )
    layout = layout.selectExpr(
        "bucket", "largest.crowd AS inside", "n_inside", "size - n_inside AS n_outside"
    )
    inter_cluster_links = _find_bucket_links(
        labeled_nodes, materialize(layout, "buckets"), tables, threshold, block_rows
    )

    leaders = nodes.selectExpr("node AS crowd", "vector AS centre").join(
        members.select("crowd").distinct(), "crowd"
    )
    cluster_nodes = cluster_nodes.select("node", "crowd", "vector", "copies")
    leaders = materialize(leaders, "leaders")
    intra_cluster_links = find_cluster_links(
        cluster_nodes, leaders, threshold, _CLUSTER_BLOCK_FACTOR * block_rows
    )
    return materialize(inter_cluster_links.union(intra_cluster_links), "found")


def _explode_buckets(nodes: DataFrame, tables: HashTables) -> DataFrame:
    """Explode each node into one row per hash ``table``, with its ``bucket`` in that table."""
    masks = array(
        *(
            array(*(lit(word).cast("long") for word in mask))
            for mask in tables.masks.tolist()
        )
    )
    masked = [
        col(name).bitwiseAND(col("mask")[index])
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    entries = nodes.drop("vector").select("*", posexplode(masks).alias("table", "mask"))
    return entries.withColumn(
        "bucket", xxhash64("group", "length", "table", *masked)
    ).drop("mask")


def _find_dense_clusters(
    nodes: DataFrame, large_buckets: DataFrame, tables: HashTables, block_rows: int
) -> DataFrame:
    """Return ``node, crowd``, assigning each node to the lowest-id leader of its large buckets with a similar signature."""
    leaders = large_buckets.join(
        nodes.select(
            col("node").alias("leader"), struct(*_SIGNATURE_COLUMNS).alias("led_by")
        ),
        "leader",
    )
    entries = lookup(
        _explode_buckets(nodes, tables),
        materialize(leaders, "leaders"),
        ["bucket"],
        "inner",
        salt_by=["node"],
    )
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col("led_by")[name]))
        for name in _SIGNATURE_COLUMNS
    )
    assignments = (
        entries.filter(hamming_distance <= tables.max_flips)
        .groupBy("node")
        .agg(F.min("leader").alias("crowd"))
    )
    assignments = materialize(assignments, "followers")
    clusters = materialize(
        assignments.groupBy("crowd").count().filter(col("count") > block_rows), "crowds"
    )
    return materialize(
        lookup(assignments, clusters, ["crowd"], "left_semi", salt_by=["node"]),
        "members",
    )


def _find_bucket_links(
    nodes: DataFrame,
    layout: DataFrame,
    tables: HashTables,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Find inter-cluster links. ``layout`` lists the large buckets, each with its largest cluster in ``inside``."""
    entries = lookup(
        _explode_buckets(nodes, tables), layout, ["bucket"], salt_by=["node"]
    )
    entries = entries.fillna({"n_inside": 0, "n_outside": 1})
    tiles = with_tiles(entries, "bucket", col("crowd") == col("inside"), block_rows)
    tiles = tiles.select("tile", "side", "table", "node", "crowd", *_SIGNATURE_COLUMNS)
    candidates = partition_by_tile(tiles).mapInArrow(
        partial(_filter_candidate_nodes, tables=tables), tiles.schema
    )
    candidates = candidates.join(
        broadcast_if_small(nodes.select("node", "group", "vector", "copies")), "node"
    )
    return partition_by_tile(candidates).mapInArrow(
        partial(_verify_candidates, tables=tables, threshold=threshold), LINKS_SCHEMA
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, tables: HashTables
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of inter-cluster pairs with similar signatures that did not collide in an earlier table."""
    tile, side, table, cluster = (
        tiles[name].to_numpy() for name in ("tile", "side", "table", "crowd")
    )
    signatures = np.stack([tiles[name].to_numpy() for name in _SIGNATURE_COLUMNS]).view(
        np.uint64
    )
    # In a single-block tile, pair each row with later rows. In a two-block tile, pair the first block with the second.
    starts = np.where(side == 0, np.arange(len(tile)) + 1, _find_run_ends(tile, side))
    n_pairs = _find_run_ends(tile) - starts
    for rows in np.split(
        np.arange(len(tile)),
        find_run_starts(np.cumsum(n_pairs) // _PAIR_BATCH_SIZE)[1:],
    ):
        left = np.repeat(rows, n_pairs[rows])
        right = ranges(starts[rows], n_pairs[rows])
        diff_bits = signatures[:, left] ^ signatures[:, right]
        pairs = np.flatnonzero(
            np.bitwise_count(diff_bits).sum(axis=0) <= tables.max_flips
        )
        pairs = pairs[cluster[left[pairs]] != cluster[right[pairs]]]
        for table_index, mask in enumerate(tables.masks.view(np.uint64)):
            pairs = pairs[
                (table[left[pairs]] <= table_index)
                | (diff_bits[:, pairs] & mask[:, None]).any(axis=0)
            ]
        yield left[pairs], right[pairs]


def _filter_candidate_nodes(
    batches: Iterator[pa.RecordBatch], tables: HashTables
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        has_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(tiles, tables):
            has_candidate[left] = has_candidate[right] = True
        yield tiles.filter(has_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], tables: HashTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        points = rescale_vectors(tiles["vector"])
        lengths = tiles["vector"].value_lengths().to_numpy()
        norms = np.linalg.norm(points, axis=1)
        copies = tiles["copies"].to_numpy()
        groups = tiles["group"].dictionary_encode().indices.to_numpy()
        n_links = np.zeros(len(tiles), np.int64)
        roots = np.arange(len(tiles))
        for left, right in _iter_candidate_pairs(tiles, tables):
            cosines = _inner_products(points, left, right) / (
                norms[left] * norms[right]
            )
            is_linked = (
                (cosines >= threshold)
                & (groups[left] == groups[right])
                & (lengths[left] == lengths[right])
            )
            left, right = left[is_linked], right[is_linked]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = find_component_roots(len(tiles), roots[left], roots[right])[roots]
        links = pa.record_batch(
            {
                "node": tiles["node"],
                "n_links": n_links,
                "root": tiles["node"].take(roots),
            }
        )
        yield links.filter(n_links > 0)


def _inner_products(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    step = max(_PAIR_BATCH_SIZE // points.shape[1], 1)
    for i in range(0, len(left), step):
        products[i : i + step] = np.einsum(
            "ij,ij->i", points[left[i : i + step]], points[right[i : i + step]]
        )
    return products


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each position, the exclusive end index of its run of equal values."""
    starts = find_run_starts(*columns)
    lengths = np.diff(starts, append=len(columns[0]))
    return np.repeat(starts + lengths, lengths)
