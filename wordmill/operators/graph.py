"""Iterative algorithms on edge lists. Lineage is truncated by checkpointing to shared storage, never to executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize

EDGES_PER_SHARD = 200_000
_ITERATIONS_PER_CHECKPOINT = 5


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected ``source, target`` edge into two directed edges, keeping the other columns."""
    both_directions = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return edges.select(
        expr(both_directions),
        *(name for name in edges.columns if name not in ("source", "target")),
    )


def iterate_scores(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Iterate ``score = base + sum(weight * source score)`` over incoming edges, updating all nodes synchronously.

    ``nodes`` has ``node, base``, the initial ``score`` and ``n_links``, an upper bound on the node's out-degree.
    ``edges`` has ``source, target, weight``. Returns ``node, score``.

    To limit skew, a hub's edges are hashed into shards of about ``links_per_shard`` and its score is replicated to
    each shard, so no task holds all of its edges. Incoming contributions are partially summed before the shuffle.
    """
    nodes = nodes.withColumn(
        "n_shards", expr(f"int(n_links div {links_per_shard}) + 1")
    )
    hubs = nodes.filter("n_shards > 1").selectExpr("node AS source", "n_shards")
    has_hubs = not hubs.isEmpty()
    if has_hubs:
        shard = expr("int(pmod(xxhash64(target), coalesce(n_shards, 1)))")
        edges = (
            lookup(edges, hubs, ["source"], salt_by=["target"])
            .withColumn("shard", shard)
            .drop("n_shards")
        )
    edges = materialize(edges, "links")
    base_scores = nodes.selectExpr("node", "double(base) AS score", "n_shards")

    scores = nodes
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        shard_exprs = (
            ["explode(sequence(0, n_shards - 1)) AS shard"] if has_hubs else []
        )
        source_scores = scores.selectExpr("node AS source", "score", *shard_exprs)
        contributions = edges.join(
            source_scores, ["source", "shard"] if has_hubs else ["source"]
        )
        scores = (
            contributions.selectExpr(
                "target AS node", "weight * score AS score", "1 AS n_shards"
            )
            .unionByName(base_scores)
            .groupBy("node")
            .agg(F.sum("score").alias("score"), F.max("n_shards").alias("n_shards"))
        )
    return scores.select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected ``source, target`` edges with the ``label`` of its connected component.

    Uses randomised contraction (Bögeholz et al., 2020): each node merges into its neighbour with the smallest
    hash, with a new seed in each iteration. The graph shrinks geometrically regardless of topology, so even a
    long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_smallest_neighbours(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        for endpoint, other in (("source", "target"), ("target", "source")):
            labeled_edges = lookup(
                edges,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
                salt_by=[other],
            )
            edges = labeled_edges.selectExpr(f"label AS {endpoint}", other)
        remaining = edges.filter("source != target").selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialize(remaining.distinct(), "edges")

    labels = mappings[0]
    for mapping in mappings[1:]:
        joined = lookup(
            labels,
            mapping.selectExpr("node AS label", "label AS merged"),
            ["label"],
            salt_by=["node"],
        )
        labels = joined.selectExpr("node", "coalesce(merged, label) AS label")
    return materialize(labels, "labels")


def _smallest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS label)"
        for endpoint in ("source", "target")
    ]
    return (
        to_directed_edges(edges)
        .groupBy(col("source").alias("node"))
        .agg(expr(f"min(least({', '.join(ranked)})).label AS label"))
    )
