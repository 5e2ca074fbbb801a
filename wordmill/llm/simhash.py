"""Near-duplicate detection with SimHash, using vantage-point trees for exact Hamming distance search."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, pmod, xxhash64

from wordmill.llm.batches import (
    Words,
    split_leading_rows,
    lengths_to_offsets,
    prepare_text_workers,
    ranges,
    rebatch,
    iter_text_slices,
)
from wordmill.llm.columns import document_key, unwrap_rows, wrap_rows
from wordmill.llm.components import (
    find_component_roots,
    with_components,
    with_component_id,
)
from wordmill.runtime.joins import broadcast_if_small, lookup, repartition_if_small
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

_HASH_SEED = 42
_ALL_BITS = 0xFFFF_FFFF_FFFF_FFFF
_HALF_MASKS = (0xFFFF_FFFF_0000_0000, 0x0000_0000_FFFF_FFFF)
_SAMPLE_PER_SHARD = 32
_MIN_ROWS_PER_SHARD = 512
_VANTAGE_TRIALS = 2
_LEAF_POINTS = 128
_QUERY_BATCH_SIZE = 250_000
_QUERIES_PER_COMPARISON = 8_192


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash (Charikar, 2002) of a text column as a long.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words is hashed with XXH64, including
    duplicates; a shorter text is a single shingle. Each output bit is set if it is set in more than half of the
    hashes. Text that is null or has no words returns 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            _simhash(texts[text_slice], shingle_words)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks).view(np.int64))

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, fingerprint, component_id`` for each row.

    Two documents share an edge if their :func:`fingerprint` values differ in at most ``max_distance`` bits. The
    search is exact, so no edge is missed. ``component_id`` is the smallest id in the row's connected component.

    Fingerprints are deduplicated first, so exact duplicates cost one row. They are then partitioned by Hamming
    distance from vantage points (Yianilos, 1993) into shards of about ``shard_rows`` rows. The top of the tree is
    fitted on about 32 sampled fingerprints per shard, which only affects load balance. Each fingerprint is indexed
    in its home shard and also queries the local tree of every shard that the triangle inequality cannot prune.
    Shards emit a spanning forest of their edges rather than all pairs.

    Matching fingerprints differ in at most ``max_distance // 2`` bits in at least one 32-bit half. One tree is built
    per half, and its nodes may split on that half alone, which replicates far fewer queries across their boundaries.

    Texts that are null or have no words get fingerprint 0 and are matched like any other. Duplicate rows get
    identical results. A row with a null id gets the smallest id in its component, if there is one. Long texts are
    not truncated. Empty input returns no rows.
    """
    groups_df = _assign_components(
        docs, id_column, text_column, shingle_words, max_distance, shard_rows
    )
    return groups_df.selectExpr(
        "key.id AS doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`near_duplicate_groups` group, choosing one with the smallest id."""
    groups_df = _assign_components(
        docs, id_column, text_column, shingle_words, max_distance, shard_rows
    )
    canonical = groups_df.filter("key.id <=> component_id").groupBy("component")
    canonical = materialize(
        canonical.agg(F.min("key").alias("key"), F.count("*").alias("n_rows")),
        "survivors",
    )
    keyed_df = wrap_rows(docs, key=document_key(id_column, text_column))
    unique_keys_df, duplicate_keys_df = (
        broadcast_if_small(canonical.filter(predicate).select("key"))
        for predicate in ("n_rows = 1", "n_rows > 1")
    )
    # Only rows with duplicate keys need their text shuffled for deduplication.
    deduplicated_df = keyed_df.join(
        duplicate_keys_df, "key", "left_semi"
    ).dropDuplicates(["key"])
    return unwrap_rows(
        keyed_df.join(unique_keys_df, "key", "left_semi").unionByName(deduplicated_df)
    )


def find_near_duplicate_edges(
    nodes_df: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return ``source, target`` edges with the same connected components as all pairs within ``max_distance``.

    ``nodes_df`` must be a materialized table of distinct ``node`` fingerprints.
    """
    spark = nodes_df.sparkSession
    ship_package(spark)
    n_nodes = nodes_df.count()
    n_shards = max(
        -(-n_nodes // shard_rows),
        min(spark.sparkContext.defaultParallelism, n_nodes // _MIN_ROWS_PER_SHARD),
    )
    n_sampled = n_shards * _SAMPLE_PER_SHARD if n_shards > 1 else 0
    sample_df = nodes_df.select("node").filter(
        pmod(xxhash64("node"), max(n_nodes, 1)) < n_sampled
    )
    sample = np.sort(_to_uint64(sample_df.toArrow()["node"]))
    shard_ids = count()
    trees = [
        build_tree(sample, half_mask, max_distance, _SAMPLE_PER_SHARD, shard_ids)
        for half_mask in _HALF_MASKS
    ]
    return (
        nodes_df.select("node")
        .mapInArrow(
            partial(_route_queries, trees=trees),
            "shard int, half int, node long, is_home boolean",
        )
        .repartitionById(next(shard_ids), "shard")
        .sortWithinPartitions(desc("is_home"), "node")
        .mapInArrow(
            partial(_search_shard, max_distance=max_distance),
            "source long, target long",
        )
    )


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    shard_rows: int,
) -> DataFrame:
    prepare_text_workers(docs.sparkSession)
    texts_df = docs.select(
        document_key(id_column, text_column).alias("key"),
        col(text_column).alias("text"),
    )
    fingerprints_df = repartition_if_small(texts_df, "key").select(
        "key", fingerprint(col("text"), shingle_words).alias("node")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("key.id").alias("first_id")), "nodes"
    )
    edges_df = materialize(
        find_near_duplicate_edges(nodes_df, max_distance, shard_rows), "links"
    )
    components_df = materialize(
        with_component_id(with_components(nodes_df, edges_df), "first_id").drop(
            "first_id"
        ),
        "groups",
    )
    return lookup(fingerprints_df, components_df, ["node"], "inner", salt_by=["key"])


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    fingerprints = np.zeros(len(texts), np.uint64)
    has_words = words.counts > 0
    lengths = np.minimum(words.counts[has_words], shingle_words)
    n_shingles = words.counts[has_words] - lengths + 1
    shingle_starts = ranges(words.bounds[:-1][has_words], n_shingles)
    hashes = words.hash_runs(shingle_starts, np.repeat(lengths, n_shingles), _HASH_SEED)
    offsets = lengths_to_offsets(n_shingles)[:-1]
    majority_bits = np.zeros(len(n_shingles), np.uint64)
    for bit in range(32):
        # Pack two 32-bit counters into one sum to count a bit from each half of the hash at once.
        packed_counts = np.add.reduceat((hashes >> bit) & 0x1_0000_0001, offsets)
        for position, n_set in (
            (bit, packed_counts & 0xFFFF_FFFF),
            (bit + 32, packed_counts >> 32),
        ):
            majority_bits |= (2 * n_set > n_shingles).astype(np.uint64) << position
    fingerprints[has_words] = majority_bits
    return fingerprints


@dataclass(frozen=True)
class Leaf:
    number: int
    members: np.ndarray


@dataclass(frozen=True)
class Fork:
    """An internal vantage-point tree node that measures Hamming distance over the bits in ``mask``.

    Points in ``inside`` are within ``radius`` of ``vantage``. Matching points are within ``reach`` of each other.
    """

    vantage: int
    mask: int
    reach: int
    radius: int
    inside: "Fork | Leaf"
    outside: "Fork | Leaf"


def build_tree(
    points: np.ndarray,
    half_mask: int,
    max_distance: int,
    leaf_size: int,
    leaf_ids: Iterator[int],
) -> Fork | Leaf:
    """Build a vantage-point tree over distinct points.

    The tree finds the pairs within ``max_distance`` that differ in at most ``max_distance // 2`` bits of ``half_mask``.
    """

    def build_subtree(members: np.ndarray) -> Fork | Leaf:
        if len(members) <= leaf_size:
            return Leaf(next(leaf_ids), members)
        node_points = points[members]
        _, radius, vantage, mask, search_radius = min(
            (
                *_best_radius(
                    _hamming_distances(node_points, vantage, mask), search_radius
                ),
                vantage,
                mask,
                search_radius,
            )
            for vantage in node_points[
                :: -(-len(node_points) // _VANTAGE_TRIALS)
            ].tolist()
            for mask, search_radius in (
                (half_mask, max_distance // 2),
                (_ALL_BITS, max_distance),
            )
        )
        is_inside = _hamming_distances(node_points, vantage, mask) <= radius
        return Fork(
            vantage,
            mask,
            search_radius,
            radius,
            build_subtree(members[is_inside]),
            build_subtree(members[~is_inside]),
        )

    return build_subtree(np.arange(len(points)))


def iter_candidate_leaves(
    tree: Fork | Leaf, queries: np.ndarray, is_home: bool
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each candidate leaf, the indices of the queries that could match in it, and whether it is their home leaf.

    Queries indexed in this tree (``is_home``) only branch off their home path from inside to outside, since each pair
    only needs to be found in one direction.
    """
    stack = [(tree, np.arange(len(queries)), np.full(len(queries), is_home))]
    while stack:
        node, active, on_home_path = stack.pop()
        if isinstance(node, Leaf):
            yield node, active, on_home_path
            continue
        margins = (
            _hamming_distances(queries[active], node.vantage, node.mask) - node.radius
        )
        search_inside = margins <= np.where(on_home_path, 0, node.reach)
        search_outside = margins > -node.reach
        if search_inside.any():
            stack.append(
                (node.inside, active[search_inside], on_home_path[search_inside])
            )
        if search_outside.any():
            stack.append(
                (
                    node.outside,
                    active[search_outside],
                    (on_home_path & (margins > 0))[search_outside],
                )
            )


def _hamming_distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask)).view(
        np.int8
    )


def _best_radius(distances: np.ndarray, search_radius: int) -> tuple[float, int]:
    """Return the cost (fraction of comparisons remaining) and radius of the most balanced split."""
    cdf = np.bincount(distances).cumsum() / len(distances)
    if len(cdf) == 1:
        return np.inf, 0
    radius = int(np.abs(cdf[:-1] - 0.5).argmin())
    inside_query_fraction = cdf[min(radius + search_radius, len(cdf) - 1)]
    outside_query_fraction = 1 - (
        cdf[radius - search_radius] if radius >= search_radius else 0
    )
    return (
        cdf[radius] * inside_query_fraction
        + (1 - cdf[radius]) * outside_query_fraction,
        radius,
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], trees: list[Fork | Leaf]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _QUERY_BATCH_SIZE):
        for half_index, tree in enumerate(trees):
            for shard, active, is_home_shard in iter_candidate_leaves(
                tree, _to_uint64(batch["node"]), is_home=True
            ):
                routing_columns = [
                    np.full(len(active), value, np.int32)
                    for value in (shard.number, half_index)
                ]
                columns = [*routing_columns, batch["node"].take(active), is_home_shard]
                yield pa.record_batch(
                    columns, names=["shard", "half", "node", "is_home"]
                )


def _search_shard(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    home_rows, remote_batches = split_leading_rows(batches, "is_home")
    if home_rows is None:
        return
    points = _to_uint64(home_rows["node"])
    tree = build_tree(
        points,
        _HALF_MASKS[home_rows["half"][0].as_py()],
        max_distance,
        _LEAF_POINTS,
        count(),
    )
    for batch in chain([home_rows], rebatch(remote_batches, _QUERY_BATCH_SIZE)):
        queries = _to_uint64(batch["node"])
        edges = []
        n_edges = 0
        for leaf, active, _ in iter_candidate_leaves(
            tree, queries, is_home=batch is home_rows
        ):
            leaf_points = points[leaf.members]
            for offset in range(0, len(active), _QUERIES_PER_COMPARISON):
                query_block = queries[active[offset : offset + _QUERIES_PER_COMPARISON]]
                distances = np.bitwise_count(query_block[:, None] ^ leaf_points)
                rows, columns = np.nonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                edges.append(np.stack([query_block[rows], leaf_points[columns]]))
                n_edges += len(rows)
                if n_edges > 4 * _QUERY_BATCH_SIZE:
                    edges, n_edges = [_spanning_forest(edges)], 0
        yield pa.record_batch(
            list(_spanning_forest(edges).view(np.int64)), names=["source", "target"]
        )


def _spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *endpoints)]
    return np.stack([nodes[nodes != roots], roots[nodes != roots]])


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
