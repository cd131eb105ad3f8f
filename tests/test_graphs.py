"""Connected components and root lookup, tested against naive edge-by-edge traversal."""

import random
from collections import defaultdict

import pytest

from evenbooks.operators.graphs import connected_components, find_roots
from evenbooks.operators.skew import HOT_GROUP_ROWS
from tests.helpers import make_df, session_settings


@pytest.mark.parametrize("links_per_task", [250, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(5)
    path = [f"p{i}" for i in rng.sample(range(400), 400)]
    edges = [
        *zip(path, path[1:]),
        *[("hub", f"s{i}") for i in range(300)],
        ("alone", "alone"),
        ("", "é"),
    ]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(150)]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))

    with session_settings(spark, {HOT_GROUP_ROWS: str(links_per_task)}):
        rows = connected_components(
            make_df(spark, "source string, target string", edges)
        ).collect()
    actual = defaultdict(set)
    for node, component in rows:
        actual[component].add(node)
    assert len(rows) == len(component_by_node)
    assert all(
        members == component_by_node[component] for component, members in actual.items()
    )


def test_find_roots_resolves_paths_and_detects_cycles(spark):
    rng = random.Random(6)
    parent_by_node = {f"c{i}": f"c{i + 1}" for i in range(300)}
    parent_by_node |= {f"r{i}": f"r{rng.randrange(105)}" for i in range(100)}
    parent_by_node |= {"self": "self", "a": "b", "b": "c", "c": "a", "tail": "a"}
    expected = {}
    for node in parent_by_node:
        path = [node]
        while path[-1] in parent_by_node and len(path) <= len(parent_by_node):
            path.append(parent_by_node[path[-1]])
        expected[node] = (
            (None, None, None)
            if path[-1] in parent_by_node
            else (len(path) - 1, path[-1], path[-2])
        )

    parents_df = make_df(
        spark,
        "node string, parent string, link string",
        [(*edge, edge[0]) for edge in parent_by_node.items()],
    )
    assert {
        row.node: (row.depth, row.root, row.link)
        for row in find_roots(parents_df).collect()
    } == expected
