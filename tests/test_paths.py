"""Weighted shortest paths against a plain search with a heap."""

from __future__ import annotations

import heapq
import random

import pytest
from graphloom.operators.paths import distances_to


def plain_distances(arcs, goal):
    found, heap = {}, [(0.0, goal)]
    while heap:
        d, node = heapq.heappop(heap)
        if node not in found:
            found[node] = d
            for s, t, length in arcs:
                if t == node:
                    heapq.heappush(heap, (d + length, s))
    return found


@pytest.mark.parametrize("width,broadcast_rows", [(None, None), (0.3, "0"), (1e6, None)])
def test_distances_equal_plain_search(spark, width, broadcast_rows):
    draw = random.Random(3)
    # a hub that a third of all arcs point to, a long chain, parallel arcs, lengths of 0, and nodes without a path
    arcs = [(draw.randrange(40), draw.choice([0, draw.randrange(40), draw.randrange(40)]), draw.choice([0.0, draw.random(), 5.0])) for _ in range(120)]
    arcs += [(i + 1, i, 0.5) for i in range(39, 46)] + [(50, 51, 1.0), (7, 50, 1.0), (0, 52, 1.0)]
    if broadcast_rows is not None:
        spark.conf.set("graphloom.join.broadcastRows", broadcast_rows)
    try:
        rows = distances_to(spark, spark.createDataFrame(arcs, "src long, dst long, length double"), 53, 0, width).collect()
    finally:
        spark.conf.unset("graphloom.join.broadcastRows")
    want = plain_distances(arcs, 0)
    assert len(rows) == len(want) and not {50, 51, 52} & want.keys()
    assert {r.node: r.distance for r in rows} == pytest.approx(want)


def test_no_arcs_reach_only_the_goal(spark):
    none = spark.createDataFrame([], "src long, dst long, length double")
    assert [tuple(r) for r in distances_to(spark, none, 5, 3).collect()] == [(3, 0.0)]
