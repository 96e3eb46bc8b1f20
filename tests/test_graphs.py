"""Tests for hierarchy traversal and connected components, checked against plain Python results."""

import random
from collections import Counter

from tests.tables import make_df
from wagelake.operators.components import connected_components, link_to_min_node
from wagelake.operators.forest import Forest
from wagelake.scratch import Scratch


def make_edge_case_parents() -> dict[int, int | None]:
    """Build a parent map with a deep chain, a wide star, cycles of length 1, 2 and 7, and attached subtrees."""
    rng = random.Random(3)
    parents = {0: None} | {node: node - 1 for node in range(1, 40)}
    parents |= {100: None} | dict.fromkeys(range(101, 180), 100)
    parents |= {200: 200, 201: 202, 202: 201} | {
        210 + offset: 210 + (offset + 3) % 7 for offset in range(7)
    }
    parents |= {220: 212} | {node: node - 1 for node in range(221, 240)}
    for node in range(300, 360):
        parents[node] = rng.choice(list(parents))
    return parents


def walk_ancestors(parents: dict, node: int | None) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_forest_computes_roots_cycles_and_subtree_totals(spark, both_plans):
    parents = make_edge_case_parents()
    paths = {node: walk_ancestors(parents, node) for node in parents}
    rows = [
        {"node": node, "parent": parent, "pay": node + 1}
        for node, parent in parents.items()
    ]
    edges_df = make_df(spark, rows, "node bigint, parent bigint, pay bigint")
    with Scratch(spark) as scratch:
        forest = Forest(edges_df, scratch)
        roots = {row.node: (row.root, row.depth) for row in forest.roots().collect()}
        cycles = dict(forest.loops().collect())
        totals = dict(
            forest.subtree_totals(edges_df.select("node", "pay"), ["pay"]).collect()
        )

    assert roots == {
        node: (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        for node, path in paths.items()
    }
    assert cycles == {
        node: min(path) for node, path in paths.items() if parents[path[-1]] == node
    }
    expected = Counter()
    for node, path in paths.items():
        expected.update(dict.fromkeys(path, node + 1))
    assert totals == expected


def test_connected_components_handles_randomly_ordered_chain_and_hot_key(
    spark, both_plans
):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 60)
    groups = [chain[start : start + 2] for start in range(59)]
    groups += [list(range(1000, 1100)), [2000], [2001, 2002]]
    members = [
        {"node": node, "key": key} for key, group in enumerate(groups) for node in group
    ]
    edges_df = link_to_min_node(make_df(spark, members * 2, "node bigint, key int"))
    assert edges_df.count() == 59 + 99 + 1

    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(range(1000, 1100), 1000)
    assert dict(connected_components(edges_df).collect()) == expected | {
        2001: 2001,
        2002: 2001,
    }
