"""Ranks inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def rank_in_group(df: DataFrame, group: str, order: list[Column], rows: int, name: str = "rank") -> DataFrame:
    """Add ``name``: a gapless rank from 0 in each ``group``, in random order.

    Every group is dealt into ``rows / ROWS_PER_BUCKET`` hash buckets.  Ranks
    are taken inside a bucket and shifted by the sizes of the buckets before
    it, so a group holding most of the table is still spread over all tasks.
    ``order`` names what tells rows apart; rows equal in all of it may swap."""
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    ranked = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    return ranked.join(shifts, [group, "_bucket"]).withColumn(name, F.col("_row") + F.col("_shift")).drop(
        "_bucket", "_row", "_shift")
