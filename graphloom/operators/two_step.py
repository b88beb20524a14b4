"""What nodes reach in two steps, and triangles: products of a graph with itself.

The product of an adjacency matrix with itself has an entry for every path of
two arcs.  It is worked out for groups of nodes.  A node's targets travel as one
list to every group with a link to it, and only once to each, however many nodes
of the group link there.  Paths are first followed where a group has come
together, so none of them is ever moved.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.ordering import bucket_of
from graphloom.operators.joins import lookup_hot_keys, lookup_join

#: Node ids per range of columns.
RANGE = 1 << 22
#: Targets that are gathered before they are added up.
GATHERED = 1 << 20
#: Arcs that begin in one group of nodes.
GROUP_ARCS = 1 << 19

#: Turns a node, its targets and the targets of each of these into columns.
ReadNode = Callable[[int, np.ndarray, list[np.ndarray]], list[np.ndarray]]


def target_lists(arcs: DataFrame) -> DataFrame:
    """(src, range, targets): each node's targets as offsets into ranges."""
    return arcs.groupBy("src", bucket_of("dst", RANGE).alias("range")).agg(
        F.collect_list((F.col("dst") % RANGE).cast("int")).alias("targets"))


def in_groups(arcs: DataFrame, groups: int) -> DataFrame:
    """(group, src, dst): ``arcs`` with the group of the node they begin at."""
    return arcs.select(F.pmod(F.hash("src"), F.lit(groups)).alias("group"), "src", "dst")


def lists_for_groups(dealt: DataFrame) -> DataFrame:
    """(src, reader, range, targets): the targets of each node for every group
    with an arc to it, its reader."""
    return dealt.select(F.col("dst").alias("src"), F.col("group").alias("reader")).distinct().join(target_lists(dealt), "src")


def add_up(targets: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct targets in order, with the sums of their counts."""
    together, place = np.unique(np.concatenate(targets), return_inverse=True)
    return together, np.bincount(place, np.concatenate(counts), len(together)).astype(np.int64)


def portions(lists: list[np.ndarray]) -> list[tuple[int, int]]:
    """Where to cut ``lists`` so that each portion holds about ``GATHERED``
    values, or a single list."""
    number = np.cumsum([len(part) for part in lists]) // GATHERED
    cuts = np.flatnonzero(np.diff(number, prepend=-1)).tolist()
    return list(zip(cuts, [*cuts[1:], len(lists)]))


def paths_to(direct: np.ndarray, lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct nodes at the end of one or two arcs, the number of paths of two
    arcs to each, and whether an arc leads there."""
    targets, counts, gathered = [direct], [np.zeros(len(direct))], 0
    for part in lists:
        targets.append(part)
        counts.append(np.ones(len(part)))
        gathered += len(part)
        if gathered > GATHERED:
            merged, paths = add_up(targets, counts)
            targets, counts, gathered = [merged], [paths], 0
    found, paths = add_up(targets, counts)
    return found, paths, np.isin(found, direct)


def two_steps(arcs: DataFrame, read: ReadNode, schema: str) -> DataFrame:
    """Apply ``read`` to every node with arcs.

    ``arcs`` (src, dst) holds dense ids, each pair once.  ``schema`` names the
    columns that ``read`` returns, all of them long."""
    dealt = in_groups(arcs, max(1, -(-arcs.count() // GROUP_ARCS)))
    names = [field.split()[0] for field in schema.split(", ")]

    def follow(links: pa.Table, lists: pa.Table) -> pa.Table:
        by_via: dict[int, np.ndarray] = {}
        for batch in lists.select(["src", "range", "targets"]).to_batches():
            ends, values = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
            for i, (via, number) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                part = values[ends[i] : ends[i + 1]] + np.int64(number * RANGE)
                by_via[via] = np.concatenate([by_via[via], part]) if via in by_via else part
        src, dst = (links.column(c).to_numpy() for c in ("src", "dst"))
        none = np.zeros(0, np.int64)
        order = np.argsort(src, kind="stable")
        src, dst = src[order], dst[order]
        starts = np.flatnonzero(np.diff(src, prepend=-1))
        out = [read(int(src[a]), dst[a:b], [by_via.get(via, none) for via in dst[a:b].tolist()])
               for a, b in zip(starts, [*starts[1:], len(src)])]
        columns = [np.concatenate(c) for c in zip(*out)] if out else [none] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    return dealt.groupBy("group").cogroup(lists_for_groups(dealt).groupBy("reader")).applyInArrow(follow, schema)


def reach(arcs: DataFrame) -> DataFrame:
    """(node, one_hop, within_two_hops): how many other nodes each node with
    arcs reaches by one arc, and by one or two."""

    def count(node: int, direct: np.ndarray, lists: list[np.ndarray]) -> list[np.ndarray]:
        found, _, _ = paths_to(direct, lists)
        return [np.array([n]) for n in (node, len(direct), (found != node).sum())]

    return two_steps(arcs, count, "node long, one_hop long, within_two_hops long")


def suggestions(arcs: DataFrame, k: int) -> DataFrame:
    """(node, target, shared): for each node up to ``k`` targets of two arcs
    that no arc leads to, by most paths, then smallest id; in no order."""

    def best(node: int, direct: np.ndarray, lists: list[np.ndarray]) -> list[np.ndarray]:
        targets, paths, linked = paths_to(direct, lists)
        new = np.flatnonzero(~linked & (targets != node))
        if len(new) > k:
            least = np.partition(paths[new], len(new) - k)[len(new) - k]
            more, same = new[paths[new] > least], new[paths[new] == least]
            new = np.concatenate([more, same[: k - len(more)]])
        return [np.full(len(new), node), targets[new], paths[new]]

    return two_steps(arcs, best, "node long, target long, shared long")


def triangles(links: DataFrame) -> DataFrame:
    """(node, triangles) for the nodes in at least one triangle.

    ``links`` (src, dst) holds each pair of neighbours in both directions.
    Only arcs from the node of lower degree to that of higher degree are
    followed.  Then no node has more than ``sqrt(2 * links)`` targets, hubs
    included, and every triangle is found once, from its lowest node."""
    degrees = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree")).checkpoint()
    n = degrees.count()
    ranked = links.where("src < dst")
    hot = {end: lookup_hot_keys(ranked, end, n) for end in ("src", "dst")}
    for end in ("src", "dst"):
        ranks = degrees.select(F.col("node").alias(end), F.struct("degree", "node").alias(f"{end}_rank"))
        ranked = lookup_join(ranked, end, ranks, n, hot=hot[end])
    low, high = F.least("src_rank", "dst_rank"), F.greatest("src_rank", "dst_rank")
    upward = ranked.select(low["node"].alias("src"), high["node"].alias("dst")).checkpoint()

    def corners(node: int, above: np.ndarray, lists: list[np.ndarray]) -> list[np.ndarray]:
        found, counts, closed = [], [], 0
        for begin, end in portions(lists):
            # whatever lies above one of ``above`` and is among them closes a triangle
            tops, sizes = np.concatenate(lists[begin:end]), [len(part) for part in lists[begin:end]]
            closing = np.isin(tops, above)
            both, times = np.unique([tops[closing], np.repeat(above[begin:end], sizes)[closing]], return_counts=True)
            found.append(both)
            counts.append(times)
            closed += closing.sum()
        return [np.concatenate([*found, [node]]), np.concatenate([*counts, [closed]])]

    return two_steps(upward, corners, "node long, triangles long").groupBy("node").agg(
        F.sum("triangles").alias("triangles")).where("triangles > 0")
