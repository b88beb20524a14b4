"""Strongly connected components by colouring forwards and backwards.

Every node takes the highest label among all that reach it.  Whatever reaches
the node that a label belongs to has then the same label as that node or a
higher one, so a component never spans two labels.  Among nodes of one label,
those that reach its owner form the owner's component.  They are set aside and
the rest is coloured again.  Labels are drawn anew each time: with fixed ones, a
long chain would lose a single node per turn.

A label also tells of a node that reaches its holder.  Taking over that node's
own label therefore doubles the distance that labels travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.joins import lookup_hot_keys, lookup_join
from graphloom.session import written


def highest_labels(arcs: DataFrame, seed: int) -> DataFrame:
    """(node, label): for every node on an arc the highest label of all nodes
    that reach it, itself included.  A label is a draw and its owner."""
    nodes = arcs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = written(nodes.withColumn("label", F.struct(F.xxhash64(F.lit(seed), "node").alias("draw"), F.col("node").alias("owner"))))
    n = labels.count()
    hot = lookup_hot_keys(arcs, "src", n)
    moved = True
    while moved:
        offered = lookup_join(arcs, "src", labels.select(F.col("node").alias("src"), "label"), n, hot=hot).groupBy(
            F.col("dst").alias("node")).agg(F.max("label").alias("offer"))
        # written, since the next lookup reads it on both sides
        nearer = written(labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("old"), F.greatest("label", F.coalesce("offer", "label")).alias("label")))
        owners = nearer.select(F.col("node").alias("owner"), F.col("label").alias("farther"))
        labels = written(lookup_join(nearer.withColumn("owner", F.col("label.owner")), "owner", owners, n).select(
            "node", F.greatest("label", "farther").alias("label"), "old"))
        moved = labels.where("label != old").limit(1).count() > 0
        labels = labels.select("node", "label")
    return labels


def on_cycles_only(arcs: DataFrame) -> DataFrame:
    """``arcs`` without those that begin or end where no path can go on: their
    outer nodes are components of their own."""
    sources, targets = arcs.select(F.col("src").alias("dst")).distinct(), arcs.select(F.col("dst").alias("src")).distinct()
    return arcs.join(sources, "dst", "left_semi").join(targets, "src", "left_semi").select("src", "dst")


def strong_components(arcs: DataFrame) -> DataFrame:
    """(node, component) for nodes of components with two nodes or more, each
    named after one of its nodes.

    ``arcs`` (src, dst) holds each pair once and no node twice in a pair."""
    arcs = written(on_cycles_only(arcs))
    found, seed = arcs.sparkSession.createDataFrame([], "node long, component long"), 0
    while arcs.limit(1).count():
        seed += 1
        colours = highest_labels(arcs, seed)
        n = colours.count()
        inside, hot = arcs, {end: lookup_hot_keys(arcs, end, n) for end in ("src", "dst")}
        for end in ("src", "dst"):
            colour = colours.select(F.col("node").alias(end), F.col("label.owner").alias(f"{end}_colour"))
            inside = lookup_join(inside, end, colour, n, hot=hot[end])
        inside = written(inside.where("src_colour = dst_colour").select("src", "dst"))
        # the owner has the highest label of its colour, so who reaches it takes that label backwards
        back = highest_labels(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), seed)
        done = written(back.join(colours.withColumnRenamed("label", "colour"), "node").where("label = colour").select(
            "node", F.col("label.owner").alias("component")))
        found = found.unionByName(done)
        for end in ("src", "dst"):
            inside = inside.join(done.select(F.col("node").alias(end)), end, "left_anti")
        arcs = written(on_cycles_only(inside.select("src", "dst")))
    return found
