"""Exact top-k vector search, using one KD-tree per shard."""

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wordmill.llm.batches import (
    split_leading_rows,
    to_padded_matrix,
    lengths_to_offsets,
    rebatch,
)
from wordmill.llm.columns import is_finite_vector
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

MAX_REGIONS = 4096
MAX_SAMPLE_VALUES = 2**23

_SAMPLE_ROWS_PER_REGION = 64
_QUERIES_PER_PARCEL = 8192
_QUERIES_PER_BLOCK = 256
_INT64_INFO = np.iinfo(np.int64)
_LARGEST_EXACT_DOUBLE = 2**53


class InnerProduct:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


class Euclidean:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.stack([-((points - query) ** 2).sum(axis=1) for query in queries])

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return -((queries - np.minimum(np.maximum(queries, low), high)) ** 2).sum(
            axis=1
        )


_METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    metric: str = "inner_product",
    skip_own_id: bool = True,
    shard_rows: int = 100_000,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the exact top ``k`` matches in ``rows`` for each query, as ``query_id, rank, neighbour_id, score``.

    The score is the inner product or, for ``euclidean``, the negative squared distance. Higher is better, and ties
    are broken by the smaller id. Integer vectors are scored exactly, with scores clipped to the int64 range.

    The top-level median splits are fitted on a sample of at most ``MAX_SAMPLE_VALUES`` values, which only affects
    load balance. They partition the space into up to ``MAX_REGIONS`` regions. Each region is one shard of about
    ``shard_rows`` rows; a skewed region (e.g. many duplicate vectors) is salted by id across several shards.

    The search runs in two passes. Each query first searches its home shard. Its k-th score there becomes the
    threshold for the second pass, which prunes the regions, tree nodes and rows that cannot improve the result.
    Queries are shuffled as compressed payloads; each task builds one shard's tree and streams queries through it.

    Rows and queries with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors
    are zero-padded. Duplicate ids are deduplicated by keeping the greatest vector. A query with fewer than ``k``
    candidates returns all of them, and empty input returns no rows.
    """
    if metric not in _METRICS or k < 1:
        raise ValueError(
            f"k must be positive and the metric one of {', '.join(_METRICS)}"
        )
    spark = rows.sparkSession
    ship_package(spark)
    is_integer = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in (rows, queries)
    )
    sql_type = "long" if is_integer else "double"
    points_df = materialize(
        _prepare_vectors(rows, id_column, vector_column, sql_type), "points"
    )
    queries_df = materialize(
        _prepare_vectors(queries, id_column, vector_column, sql_type), "queries"
    )
    n_points = points_df.count()
    width = points_df.union(queries_df).agg(F.max(size("vector"))).first()[0] or 1
    if not n_points:
        return spark.createDataFrame(
            [], f"query_id long, rank int, neighbour_id long, score {sql_type}"
        )
    n_regions = max(
        -(-n_points // shard_rows),
        min(spark.sparkContext.defaultParallelism, n_points // leaf_rows),
    )
    regions = spark.sparkContext.broadcast(
        Regions.of(points_df, n_points, min(n_regions, MAX_REGIONS), width, shard_rows)
    )
    route_queries = partial(_route_queries, regions=regions, metric=_METRICS[metric])
    search_shard = partial(
        _search_shard,
        k=k,
        width=width,
        metric=_METRICS[metric],
        skip_own_id=skip_own_id,
        leaf_rows=leaf_rows,
    )

    @arrow_udf("int")
    def assign_shard(vectors: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            regions.value.homes(to_padded_matrix(vectors, width), salts.to_numpy()),
            pa.int32(),
        )

    def run_search_pass(pass_queries_df: DataFrame) -> DataFrame:
        payloads_df = pass_queries_df.mapInArrow(
            route_queries, "shard int, parcel binary"
        )
        return (
            points_df.withColumns(
                {"shard": assign_shard("vector", xxhash64("id")), "is_point": lit(True)}
            )
            .unionByName(
                payloads_df.withColumn("is_point", lit(False)), allowMissingColumns=True
            )
            .repartitionById(int(regions.value.first_shards[-1]), "shard")
            .sortWithinPartitions(desc("is_point"), "id")
            .mapInArrow(
                search_shard, f"query_id long, neighbour_id long, score {sql_type}"
            )
        )

    queries_df = queries_df.withColumn("draw", xxhash64("id"))
    first_pass_df = materialize(run_search_pass(queries_df), "neighbours")
    thresholds_df = first_pass_df.groupBy(col("query_id").alias("id")).agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries_df = queries_df.join(thresholds_df, "id", "left")
    window = Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
    ranked_df = first_pass_df.union(run_search_pass(bounded_queries_df)).withColumn(
        "rank", row_number().over(window)
    )
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "score"
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, sql_type: str
) -> DataFrame:
    valid_df = df.filter(
        col(id_column).isNotNull() & is_finite_vector(col(vector_column))
    )
    vectors_df = valid_df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast(f"array<{sql_type}>").alias("vector"),
    )
    return vectors_df.groupBy("id").agg(F.max("vector").alias("vector"))


@dataclass(frozen=True)
class Box:
    """A KD-tree node: the minimum bounding box of its points and, unless it is a leaf, two children (``halves``)."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    halves: tuple["Box", ...]

    @classmethod
    def around(cls, points: np.ndarray, members: np.ndarray, leaf_rows: int) -> "Box":
        """Build a KD-tree by median splits on the widest dimension, with at most ``leaf_rows`` points per leaf."""
        node_points = points[members]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(members) <= leaf_rows:
            return cls(low, high, members, ())
        median = len(members) // 2
        order = np.argpartition(
            node_points[:, np.argmax(high.astype(float) - low)], median
        )
        del node_points
        children = tuple(
            cls.around(points, indices, leaf_rows)
            for indices in np.split(members[order], [median])
        )
        return cls(low, high, members, children)

    def leaves(self) -> Iterator["Box"]:
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child.leaves()

    def divide(self, points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Partition the ``indices`` of arbitrary ``points`` by the tree's splits, yielding them in leaf order."""
        if not self.halves:
            yield indices
            return
        split_dim = np.argmax(self.high.astype(float) - self.low)
        is_upper = points[indices, split_dim] >= self.halves[1].low[split_dim]
        for child, in_child in zip(self.halves, (~is_upper, is_upper), strict=True):
            yield from child.divide(points, indices[in_child])


@dataclass(frozen=True)
class Regions:
    """A spatial partitioner with one region per leaf of a ``tree`` fitted on a sample.

    Stores each region's first shard id and the minimum bounding ``boxes`` of the non-empty regions.
    """

    tree: Box
    boxes: dict[int, Box]
    first_shards: np.ndarray

    @classmethod
    def of(
        cls,
        points_df: DataFrame,
        n_points: int,
        n_regions: int,
        width: int,
        shard_rows: int,
    ) -> "Regions":
        n_sampled = min(
            _SAMPLE_ROWS_PER_REGION * n_regions,
            max(MAX_SAMPLE_VALUES // width, _SAMPLE_ROWS_PER_REGION),
        )
        sample_table = (
            points_df.select("vector")
            .sample(min(n_sampled / n_points, 1.0), 0)
            .toArrow()
        )
        sample = to_padded_matrix(sample_table["vector"].combine_chunks(), width)
        tree = Box.around(sample, np.arange(len(sample)), -(-len(sample) // n_regions))

        sql_type = points_df.schema["vector"].dataType.elementType.simpleString()
        schema = f"region long, side long, size long, low {sql_type}, high {sql_type}"
        stats = (
            points_df.select("vector")
            .mapInArrow(partial(_compute_region_stats, tree=tree), schema)
            .groupBy("region", "side")
        )
        stats = (
            stats.agg(F.sum("size"), F.min("low"), F.max("high"))
            .orderBy("region", "side")
            .toArrow()
        )
        regions, _, sizes, lows, highs = (
            column.to_numpy().reshape(-1, width) for column in stats.columns
        )
        n_shards = np.ones(len(list(tree.leaves())), np.int64)
        n_shards[regions[:, 0]] = np.maximum(np.rint(sizes[:, 0] / shard_rows), 1)
        boxes = (
            Box(low, high, np.zeros(0, np.int64), ())
            for low, high in zip(lows, highs, strict=True)
        )
        return cls(
            tree,
            dict(zip(regions[:, 0].tolist(), boxes, strict=True)),
            lengths_to_offsets(n_shards),
        )

    def homes(self, points: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each point's home shard, using its salt to choose among the shards of its region."""
        shards = np.empty(len(points), np.int32)
        for region, indices in enumerate(
            self.tree.divide(points, np.arange(len(points)))
        ):
            start, end = self.first_shards[region : region + 2]
            shards[indices] = start + salts[indices] % (end - start)
        return shards

    def worth_visiting(
        self, queries: np.ndarray, thresholds: list, metric: type
    ) -> Iterator[tuple[range, np.ndarray]]:
        """Yield each candidate region's shards and the indices of the queries whose threshold it could meet."""
        for region, box in self.boxes.items():
            dtype, tolerance = _select_numeric_type(queries, box)
            for _, active in iter_candidate_leaves(
                box,
                queries.astype(dtype),
                _relax_thresholds(thresholds, dtype, tolerance),
                metric,
                tolerance,
            ):
                yield range(*self.first_shards[region : region + 2]), active


def iter_candidate_leaves(
    root: Box,
    queries: np.ndarray,
    thresholds: np.ndarray,
    metric: type,
    tolerance: float = 0,
) -> Iterator[tuple[Box, np.ndarray]]:
    """Yield leaves by descending score bound, each with the indices of the queries whose threshold it could meet.

    The caller may raise ``thresholds`` in place between leaves; queued nodes are checked against the updated values.
    """
    heap, tie_breaker = [], count()

    def push_node(box: Box, active: np.ndarray) -> None:
        low = box.low.astype(queries.dtype)
        high = box.high.astype(queries.dtype)
        bounds = metric.bounds(queries[active], low, high) + tolerance
        heapq.heappush(heap, (-bounds.max(), next(tie_breaker), box, active, bounds))

    push_node(root, np.arange(len(queries)))
    while heap:
        _, _, box, active, bounds = heapq.heappop(heap)
        active = active[_clip_to_int64(bounds) >= thresholds[active]]
        if not len(active):
            continue
        if not box.halves:
            yield box, active
        for child in box.halves:
            push_node(child, active)


def _compute_region_stats(
    batches: Iterator[pa.RecordBatch], tree: Box
) -> Iterator[pa.RecordBatch]:
    """Compute each region's point count and per-dimension min and max within one partition."""
    width = len(tree.low)
    sizes = Counter()
    bounds = {}
    for batch in batches:
        points = to_padded_matrix(batch["vector"], width)
        for region, indices in enumerate(tree.divide(points, np.arange(len(points)))):
            if len(indices):
                region_points = np.vstack([points[indices], *bounds.get(region, [])])
                bounds[region] = region_points.min(axis=0), region_points.max(axis=0)
                sizes[region] += len(indices)
    for region, (low, high) in bounds.items():
        stats = {
            "region": [region] * width,
            "side": np.arange(width),
            "size": [sizes[region]] * width,
        }
        yield pa.record_batch(stats | {"low": low, "high": high})


def _route_queries(
    batches: Iterator[pa.RecordBatch], regions: Broadcast, metric: type
) -> Iterator[pa.RecordBatch]:
    """Serialize queries into payloads keyed by target shard.

    Without a ``floor`` (score threshold) column, queries are routed to their home shard. With one, they are routed
    to every other shard that could meet the threshold.
    """

    def make_payload_row(shard: int, payload: bytes) -> pa.RecordBatch:
        return pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "parcel": [payload]}
        )

    for batch in rebatch(batches, _QUERIES_PER_PARCEL):
        vectors, queries = to_padded_matrix(
            batch["vector"], len(regions.value.tree.low)
        ), batch.drop_columns("draw")
        home_shards = regions.value.homes(vectors, batch["draw"].to_numpy())
        if "floor" not in queries.schema.names:
            queries = queries.append_column("floor", pa.nulls(len(queries)))
            yield from (
                make_payload_row(
                    shard, _serialize_rows(queries.filter(home_shards == shard))
                )
                for shard in np.unique(home_shards)
            )
            continue
        for shards, active in regions.value.worth_visiting(
            vectors, queries["floor"].to_pylist(), metric
        ):
            full_payload = _serialize_rows(queries.take(active))
            for shard in shards:
                remote = active[home_shards[active] != shard]
                if len(remote):
                    yield make_payload_row(
                        shard,
                        (
                            _serialize_rows(queries.take(remote))
                            if len(remote) < len(active)
                            else full_payload
                        ),
                    )


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    k: int,
    width: int,
    metric: type,
    skip_own_id: bool,
    leaf_rows: int,
) -> Iterator[pa.RecordBatch]:
    shard, payload_batches = split_leading_rows(batches, "is_point")
    query_batches = (
        pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        for batch in payload_batches
        for payload in batch["parcel"]
    )
    if shard is None:
        return
    ids = shard["id"].to_numpy()
    points = to_padded_matrix(shard["vector"], width)
    root = Box.around(points, np.arange(len(points)), leaf_rows)

    def search_block(
        query_ids: np.ndarray, queries: np.ndarray, initial_thresholds: list
    ) -> pa.RecordBatch:
        dtype, tolerance = _select_numeric_type(queries, root)
        queries = queries.astype(dtype)
        thresholds = _relax_thresholds(initial_thresholds, dtype, tolerance)
        best_scores = np.full((len(queries), k), -np.inf, dtype)
        best_ids = np.zeros((len(queries), k), np.int64)
        for leaf, active in iter_candidate_leaves(
            root, queries, thresholds, metric, tolerance
        ):
            leaf_ids = ids[leaf.members]
            scores = _clip_to_int64(
                metric.scores(queries[active], points[leaf.members].astype(dtype))
            )
            if skip_own_id:
                scores[query_ids[active, None] == leaf_ids] = -np.inf
            can_improve = scores.max(axis=1) >= thresholds[active]
            active = active[can_improve]
            scores = np.hstack([best_scores[active], scores[can_improve]])
            candidate_ids = np.hstack(
                [
                    best_ids[active],
                    np.broadcast_to(leaf_ids, (len(active), len(leaf_ids))),
                ]
            )
            best = np.lexsort((candidate_ids, -scores))[:, :k]
            best_scores[active], best_ids[active] = (
                np.take_along_axis(values, best, 1)
                for values in (scores, candidate_ids)
            )
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])
        matches = np.nonzero(best_scores > -np.inf)
        columns = [
            query_ids[matches[0]],
            best_ids[matches],
            best_scores[matches].astype(points.dtype),
        ]
        return pa.record_batch(columns, names=["query_id", "neighbour_id", "score"])

    for batch in rebatch(query_batches, _QUERIES_PER_PARCEL):
        vectors = to_padded_matrix(batch["vector"], width)
        # Nearby queries tend to visit the same nodes, so group them into blocks that share one traversal.
        for block in Box.around(
            vectors, np.arange(len(batch)), _QUERIES_PER_BLOCK
        ).leaves():
            query_rows = batch.select(["id", "floor"]).take(block.members)
            yield search_block(
                query_rows["id"].to_numpy(),
                vectors[block.members],
                query_rows["floor"].to_pylist(),
            )


def _select_numeric_type(queries: np.ndarray, root: Box) -> tuple[type, float]:
    """Return the fastest dtype that scores exactly, and the rounding tolerance for score bounds."""
    magnitude = sum(
        float(np.abs(values.astype(float)).max())
        for values in (queries, np.stack([root.low, root.high]))
    )
    max_score = queries.shape[1] * magnitude * magnitude
    if queries.dtype.kind == "f":
        return np.float64, max_score * queries.shape[1] * np.finfo(float).eps
    return np.float64 if max_score < _LARGEST_EXACT_DOUBLE else object, 0


def _relax_thresholds(thresholds: list, dtype: type, tolerance: float) -> np.ndarray:
    return np.array(
        [
            -np.inf if threshold is None else threshold - tolerance
            for threshold in thresholds
        ],
        dtype,
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )
