import random

import pytest

from tests.helpers import make_dataframe
from wordmill.llm.components import with_components, with_component_id


def reference_components(nodes, edges) -> dict:
    neighbours = {node: set() for node in nodes}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


@pytest.mark.parametrize("name, kind", [(int, "bigint"), (str, "string")])
def test_finds_components_of_chain_star_and_random_graphs_across_batches(
    spark, name, kind
):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(1000, n) for n in range(700, 1300)]
        + [(5, 5), (1, 0)]
    )
    edges += [
        (rng.randrange(1300, 2000), rng.randrange(1300, 2000)) for _ in range(300)
    ]
    rng.shuffle(edges)
    nodes_df = make_dataframe(
        spark, [(name(n), n) for n in range(2000)], f"node {kind}, number bigint"
    )
    edges_df = make_dataframe(
        spark,
        [tuple(map(name, edge)) for edge in edges],
        f"source {kind}, target {kind}",
    )
    result_df = with_component_id(
        with_components(nodes_df, edges_df, edges_per_batch=200), "number"
    )
    assert dict(
        result_df.select("number", "component_id").collect()
    ) == reference_components(range(2000), edges)
