"""Tests that compare the graph algorithms with plain Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.awkward import POLARITY
from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)
from wordmill.analytics import networks
from wordmill.operators.graph import iterate_scores
from wordmill.queries.entities import entity_pagerank
from wordmill.queries.language import propagate_polarity
from wordmill.queries.sql import read_sql

SENTENCES_SCHEMA = "names array<string>"
PAIRS_SCHEMA = "entity_a string, entity_b string, n_sentences bigint"


def build_adjacency(edges):
    neighbours = defaultdict(Counter)
    for src, dst, weight in edges:
        neighbours[src][dst] += weight
        neighbours[dst][src] += weight
    return neighbours


def test_pagerank(spark, awkward_dir):
    graph = build_adjacency(
        row[:3]
        for row in collect_sorted_rows(
            run_sql(read_sql("entity_cooccurrence"), awkward_dir)
        )
    )
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contribs = {node: scores[node] / graph[node].total() for node in graph}
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(
                contribs[neighbour] * weight
                for neighbour, weight in graph[node].items()
            )
            for node in graph
        }
    assert sum(scores.values()) == pytest.approx(1)
    assert_rows_equal(
        entity_pagerank(spark, awkward_dir),
        [(node, len(graph[node]), scores[node]) for node in graph],
    )


def test_polarity_propagation(spark, awkward_dir):
    edges = []
    for doc in pq.read_table(f"{awkward_dir}/parsed_docs.parquet").to_pylist():
        for words in doc["sentences"]:
            nodes = {
                num: (doc["lang"], w["form"].lower())
                for num, w in enumerate(words, 1)
                if w["upos"] == "ADJ"
            }
            arcs = [
                (nodes.get(num), nodes.get(w["head"]))
                for num, w in enumerate(words, 1)
                if w["deprel"] == "conj"
            ]
            edges += [(src, dst, 1) for src, dst in arcs if src and dst and src != dst]
    graph = build_adjacency(edges)
    seeds = {(lang, form): float(score) for lang, form, score in POLARITY}
    scores = {node: seeds.get(node, 0.0) for node in graph}
    for _ in range(10):
        sums = {
            node: sum(
                scores[neighbour] * weight for neighbour, weight in graph[node].items()
            )
            for node in graph
        }
        scores = {
            node: seeds.get(node, sums[node] / graph[node].total()) for node in graph
        }
    assert any(score and node not in seeds for node, score in scores.items())
    assert_rows_equal(
        propagate_polarity(spark, awkward_dir),
        [(*node, node in seeds, scores[node]) for node in graph],
    )


def test_sharding_high_degree_node_preserves_scores(spark):
    spokes = range(1, 40)
    nodes = make_dataframe(
        spark,
        [(0, 0.0, 1.0, len(spokes)), *((spoke, 0.5, 0.0, 1) for spoke in spokes)],
        "node int, base double, score double, n_links bigint",
    )
    edges = [
        edge for spoke in spokes for edge in ((0, spoke, 0.1 * spoke), (spoke, 0, 0.01))
    ]
    edges = make_dataframe(spark, edges, "source int, target int, weight double")
    assert_rows_equal(
        iterate_scores(nodes, edges, 3, links_per_shard=4),
        collect_sorted_rows(iterate_scores(nodes, edges, 3)),
    )


def test_connected_components_of_long_chains_and_stars(spark):
    chain = [f"chain {i:04}" for i in range(600)]
    star = [f"star {i:04}" for i in range(200)]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[-1]) for leaf in star[:-1]),
        ("", "😀"),
    ]
    sentences_df = make_dataframe(
        spark,
        [(edge,) for edge in random.Random(1).sample(edges, len(edges))],
        SENTENCES_SCHEMA,
    )
    expected = [
        (node, component[0], len(component))
        for component in (chain, star, ["", "😀"])
        for node in component
    ]
    assert_rows_equal(networks.components(sentences_df), expected)


def test_empty_graph_returns_no_rows(spark):
    assert networks.components(make_dataframe(spark, [], SENTENCES_SCHEMA)).isEmpty()
    assert networks.pagerank(
        make_dataframe(spark, [], PAIRS_SCHEMA), iterations=2
    ).isEmpty()
