"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    that can be reached.

    In each round every group of equally labelled nodes joins the group with
    the smallest label next to it, so few rounds are needed.  Labels are written
    to the checkpoint folder after each."""
    both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("next")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("next")))).alias("l"))
    both = both.select("l.node", "l.next").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("component"))
    labels = _jump(_jump(labels)).checkpoint()
    while True:
        around = labels.select(F.col("node").alias("next"), F.col("component").alias("offer"))
        offers = both.join(around, "next").groupBy("node").agg(F.min("offer").alias("offer"))
        # a whole group moves to the smallest label that one of its nodes sees
        moved = offers.join(labels, "node").where("offer < component").groupBy(F.col("component").alias("node")).agg(
            F.min("offer").alias("component")).checkpoint()
        if moved.isEmpty():
            return labels
        to = _jump(_jump(moved)).select(F.col("node").alias("component"), F.col("component").alias("to"))
        labels = labels.join(to, "component", "left").select("node", F.coalesce("to", "component").alias("component")).checkpoint()


def _jump(labels: DataFrame) -> DataFrame:
    """Each label replaced by that label's own, if it has one."""
    far = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
    return labels.join(far, "component", "left").select("node", F.least("component", F.coalesce("far", "component")).alias("component"))
