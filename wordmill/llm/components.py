"""Connected components of near-duplicate or alias graphs, computed by iterative edge contraction within batches."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, xxhash64

from wordmill.llm.batches import rebatch
from wordmill.runtime.joins import broadcast_if_small, lookup
from wordmill.runtime.session import ship_package
from wordmill.runtime.storage import materialize

EDGES_PER_BATCH = 500_000


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Add ``component``, an arbitrary representative of the connected component, to a table with one row per ``node``.

    ``edges`` is a materialized table of undirected ``source, target`` edges with non-null numeric or string endpoints.

    Each iteration contracts every batch of edges to one root per local component. A node that appears in several
    batches connects their roots, and those connections are the next iteration's edges. Roots are chosen by a hash
    reseeded on each iteration, so chains shrink geometrically. A high-degree node costs one row per batch rather than
    one per edge.
    """
    spark = edges.sparkSession
    ship_package(spark)
    node_type = edges.schema["source"].dataType.simpleString()
    mappings, n_edges = [], edges.count()
    while n_edges:
        n_partitions = max(
            spark.sparkContext.defaultParallelism, -(-n_edges // edges_per_batch)
        )
        ranks = [
            xxhash64(lit(len(mappings)), column).alias(f"{column}_rank")
            for column in ("source", "target")
        ]
        # Sort so that task retries deterministically produce the same batches and roots.
        roots = (
            edges.coalesce(n_partitions)
            .sortWithinPartitions("source", "target")
            .select("source", "target", *ranks)
            .mapInArrow(
                partial(_contract_edges, n_edges=edges_per_batch),
                f"node {node_type}, root {node_type}",
            )
        )
        merged = roots.groupBy("node").agg(
            F.min("root").alias("component"), collect_set("root").alias("roots")
        )
        mappings.append(materialize(merged.coalesce(n_partitions), "roots"))
        root_edges = mappings[-1].selectExpr(
            "component AS source", "explode(array_remove(roots, component)) AS target"
        )
        n_edges = root_edges.count()
        # Co-locate edges with the same source in one batch, unless Spark splits their partition because of skew.
        edges = root_edges.distinct().hint("rebalance", "source")

    if not mappings:
        return nodes.withColumn("component", col("node"))
    labels = mappings.pop().select("node", "component")
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        resolved = lookup(
            mapping.select("node", "component"),
            parent_labels,
            ["component"],
            salt_by=["node"],
        )
        labels = materialize(
            resolved.selectExpr("node", "coalesce(merged, component) AS component"),
            "components",
        )
    labelled = nodes.join(broadcast_if_small(labels), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def with_component_id(members: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum ``id_column`` per component, to the output of :func:`with_components`."""
    min_ids = members.groupBy("component").agg(
        F.min(id_column).alias("component_id"), count("*").alias("size")
    )
    non_singletons = materialize(min_ids.filter("size > 1").drop("size"), "smallest")
    labelled = lookup(members, non_singletons, ["component"], salt_by=["node"])
    return labelled.withColumn("component_id", coalesce("component_id", id_column))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a batch with nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], n_edges: int
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, n_edges):
        endpoints = pa.concat_arrays(
            [edges["source"], edges["target"]]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["source_rank"], edges["target_rank"]])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        roots = find_component_roots(
            len(nodes), *np.split(np.argsort(rank_order)[codes], 2)
        )
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})
