"""Connected components against a search from node to node, on graphs made up for these tests."""

import os
import random

import pytest

from showpulse.llm.components import components
from showpulse.session import work_root

EDGES = "a long, b long"


def _lowest(edges):
    near = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    lowest = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in lowest:
                lowest[node] = start
                waiting.extend(near[node])
    return lowest


def _graphs():
    rng = random.Random(3)
    hub = [(500, n) for n in range(501, 3000)] + [(n, 500) for n in range(100)]
    chain = [(n * 7919 % 211, (n + 1) * 7919 % 211) for n in range(210)]
    return {"hub": hub, "chain": chain, "sparse": [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(250)],
            "odd": [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (4, 5), (-1 << 63, 5)], "none": []}


@pytest.mark.parametrize("graph", _graphs())
def test_every_node_gets_the_lowest_of_its_component(spark, graph):
    edges = _graphs()[graph]
    found = components(spark.createDataFrame(edges, EDGES)).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _lowest(edges)


def test_tables_of_earlier_rounds_are_deleted(spark):
    kept = lambda: {n for n in os.listdir(work_root(spark).removeprefix("file:")) if n.startswith("component-edges")}
    before = kept()
    labels = components(spark.createDataFrame([(3, 2), (2, 1)], EDGES))
    assert len(kept() - before) == 1 and before <= kept()
    assert labels.count() == 3
