"""Weighted shortest paths to one node."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.joins import hot_keys, is_broadcast, lookup_join
from graphloom.session import written

log = logging.getLogger(__name__)


def distances_to(spark: SparkSession, arcs: DataFrame, n: int, goal: int, width: float | None = None,
                 max_rounds: int = 1_000_000) -> DataFrame:
    """(node, distance) of every node with a path to ``goal``.

    ``arcs`` holds (src, dst, length) with lengths of at least 0; of parallel
    arcs the shortest counts.  ``n`` is the number of nodes.

    Distances are settled in buckets of ``width`` (four mean arcs unless given:
    narrow buckets take many rounds), nearest first.  A round passes on the improved distances
    of the nearest bucket only, so a node far away isn't visited again and
    again while shorter ways to it are still being found, and a round joins no
    more than the arcs that end in that bucket."""
    back = written(arcs.groupBy(F.col("dst").alias("src"), F.col("src").alias("dst")).agg(F.min("length").alias("length")))
    width = width or back.agg(4 * F.avg("length")).collect()[0][0] or 1.0
    hot = [] if is_broadcast(spark, n) else hot_keys(back, "src")
    bucket = F.floor(F.col("distance") / F.lit(width))
    reached = spark.createDataFrame([(goal, 0.0, True)], "node long, distance double, improved boolean")
    for i in range(max_rounds):
        nearest = reached.where("improved").groupBy(bucket.alias("b")).count().orderBy("b").limit(1).collect()
        if not nearest:
            log.info("distances settled after %d rounds", i)
            return reached.select("node", "distance")
        now = F.col("improved") & (bucket == nearest[0]["b"])
        front = reached.where(now).select(F.col("node").alias("src"), "distance")
        offers = lookup_join(back, "src", front, nearest[0]["count"], hot=hot).select(
            F.col("dst").alias("node"), (F.col("distance") + F.col("length")).alias("distance"), F.lit(True).alias("improved"))
        known = reached.select("node", "distance", (F.col("improved") & ~now).alias("improved"))
        # at equal distance the known row is the smaller one, so it stays settled
        best = known.unionByName(offers).groupBy("node").agg(F.min(F.struct("distance", "improved")).alias("best"))
        reached = written(best.select("node", "best.distance", "best.improved"))
    raise RuntimeError(f"distances did not settle in {max_rounds} rounds")
