import random
from collections import Counter, defaultdict

import pytest

from tallymill.operators.components import connected_components
from tallymill.operators.pagerank import pagerank
from tests import brute_force as plain


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(120)] + [(200, i) for i in range(201, 300)]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(60)]
    edges_df = spark.createDataFrame([*edges, (900, 900)], "src long, dst long")
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    expected = plain.components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_pagerank_with_split_hub_and_dangling_and_isolated_nodes(spark):
    rng = random.Random(2)
    edges = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(40)) for _ in range(400)
    ]
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]
    edges_df = spark.createDataFrame(weighted_edges, "src long, dst long, weight long")
    scores_df = pagerank(spark.range(45).toDF("node"), edges_df, edges_per_group=5)
    actual = [score for _, score in sorted(scores_df.collect())]
    assert actual == pytest.approx(plain.pagerank(45, edges), rel=1e-3)


def test_pagerank_raises_when_not_converged(spark):
    edges_df = spark.createDataFrame(
        [(0, 1, 1), (1, 0, 1), (2, 0, 1)], ["src", "dst", "weight"]
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        pagerank(spark.range(3).toDF("node"), edges_df, max_steps=2)
