"""Paths of two arcs and triangles around a hub, compared with sets in memory."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from graphloom.operators import joins, two_step
from graphloom.operators.strong_components import highest_labels, strong_components


def test_blocks_of_a_graph_with_a_hub(spark, monkeypatch):
    monkeypatch.setattr(two_step, "RANGE", 64)  # several blocks per node
    monkeypatch.setattr(two_step, "GATHERED", 100)  # added up in several goes
    monkeypatch.setattr(two_step, "GROUP_ARCS", 500)  # several groups of nodes
    rng = random.Random(1)
    arcs = {(rng.randrange(300), rng.randrange(300)) for _ in range(1500)}
    arcs |= {(i, 7) for i in range(300)} | {(7, i) for i in range(0, 300, 2)}
    arcs = {(a, b) for a, b in arcs if a != b}
    frame = spark.createDataFrame(sorted(arcs), "src long, dst long").repartition(8).checkpoint()
    out = {}
    for a, b in arcs:
        out.setdefault(a, set()).add(b)
    paths = {a: Counter(c for b in out[a] for c in out.get(b, ()) if c != a) for a in out}

    reach = {r.node: (r.one_hop, r.within_two_hops) for r in two_step.reach(frame).collect()}
    assert reach == {a: (len(out[a]), len(out[a] | set(paths[a]))) for a in out}

    got = {}
    for r in two_step.suggestions(frame, 5).collect():
        got.setdefault(r.node, []).append((-r.shared, r.target))
    want = {a: sorted((-n, c) for c, n in paths[a].items() if c not in out[a])[:5] for a in out}
    assert {a: sorted(rows)[:5] for a, rows in got.items()} == {a: rows for a, rows in want.items() if rows}

    near = {}
    for a, b in arcs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    links = spark.createDataFrame([(a, b) for a in near for b in near[a]], "src long, dst long").checkpoint()
    triangles = {r.node: r.triangles for r in two_step.triangles(links).collect()}
    counts = {a: sum(c in near[b] for b, c in combinations(near[a], 2)) for a in near}
    assert triangles == {a: n for a, n in counts.items() if n}


def test_strong_components_of_rings_and_chains(spark):
    rings = [(i, i // 10 * 10 + (i + 1) % 10) for i in range(50)]  # five rings of ten
    chain = [(i + 1, i) for i in range(100, 112)]
    between = [(3, 15), (18, 27), (15, 100), (45, 12), (22, 41)]  # the last three join rings 1, 2 and 4
    back = [(112, 113), (113, 112)]
    arcs = spark.createDataFrame(rings + chain + between + back, "src long, dst long").repartition(6)
    groups = {}
    for r in strong_components(arcs).collect():
        groups.setdefault(r.component, set()).add(r.node)
    want = [set(range(10)), set(range(10, 30)) | set(range(40, 50)), set(range(30, 40)), {112, 113}]
    assert sorted(map(sorted, (g for g in groups.values() if len(g) > 1))) == sorted(map(sorted, want))


def test_lists_travel_once_to_each_group(spark):
    followers = [(i, 1000) for i in range(1000)]
    followed = [(1000, i) for i in range(2000, 2500)]
    arcs = spark.createDataFrame(followers + followed, "src long, dst long").checkpoint()
    lists = two_step.lists_for_groups(two_step.in_groups(arcs, 4)).collect()
    assert sorted((r.reader, r.src, len(r.targets)) for r in lists) == [(g, 1000, 500) for g in range(4)]


def test_labels_travel_without_counting_frequent_keys_again(spark, monkeypatch):
    spark.conf.set("graphloom.join.broadcastRows", "0")
    seen = []
    count = joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", lambda df, key, *a: seen.append((key, df)) or count(df, key, *a))
    ring = spark.createDataFrame([(i, (i + 1) % 12) for i in range(12)], "src long, dst long").checkpoint()
    try:
        assert len({r.label for r in highest_labels(ring, 1).collect()}) == 1
    finally:
        spark.conf.unset("graphloom.join.broadcastRows")
    assert [key for key, _ in seen].count("src") == 1
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for _, df in seen)
