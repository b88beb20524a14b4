"""As-of join: to every row, what applied to its key at its time.

Rows of both sides are sorted together by key and time, and each row takes the
last entry before it.  A key may hold most of the rows, so keys are split over
partitions.  What a partition's first key needs from earlier ones is a single
entry per partition, which is worked out from their ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.columns import col
from graphloom.functions.ordering import range_partitions


def as_of_join(rows: DataFrame, entries: DataFrame, key: str, at: str, since: str, take: list[str]) -> DataFrame:
    """``rows`` with ``since`` and the columns ``take`` of the latest of
    ``entries`` whose ``since`` is not after the row's ``at``.

    A null ``since`` is earlier than all others.  Of entries with the same
    ``since`` the one with the smallest values counts.  Rows without an entry,
    a key or a time get nulls; none is lost or repeated."""
    known = entries.where(col(key).isNotNull()).groupBy(col(key), col(since)).agg(F.min(F.struct(*map(col, take))).alias("values"))
    known = known.select(
        col(key).alias("key"), col(since).alias("at"), F.lit(0).alias("turn"),
        F.struct(col(since), *[F.col("values")[c].alias(c) for c in take]).alias("entry"))
    asked = rows.where(col(key).isNotNull() & col(at).isNotNull())
    both = known.unionByName(asked.select(
        col(key).alias("key"), col(at).alias("at"), F.lit(1).alias("turn"), F.struct(*map(col, rows.columns)).alias("row")),
        allowMissingColumns=True)
    order = [F.asc("key"), F.asc_nulls_first("at"), F.asc("turn")]
    laid = both.repartitionByRange(range_partitions(both), *order).checkpoint().withColumn("part", F.spark_partition_id())
    ends = laid.groupBy("part").agg(
        F.min("key").alias("first"), F.max("key").alias("last"),
        F.max(F.when(F.col("turn") == 0, F.struct("key", "at", "entry"))).alias("latest")).orderBy("part").collect()
    carried, open_key, entry = [], None, None
    for end in ends:
        if entry is not None and open_key == end["first"]:
            carried.append((end["part"], open_key, entry))
        if end["latest"] is not None and end["latest"]["key"] == end["last"]:
            open_key, entry = end["last"], end["latest"]["entry"]
        elif open_key != end["last"]:
            open_key, entry = None, None
    schema = laid.select("part", "key", F.col("entry").alias("carried")).schema
    before = rows.sparkSession.createDataFrame(carried, schema)  # a row per partition at most
    latest = F.last("entry", ignorenulls=True).over(
        Window.partitionBy("part", "key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0))
    found = laid.withColumn("latest", latest).where("turn = 1").join(F.broadcast(before), ["part", "key"], "left").select(
        "row.*", F.coalesce("latest", "carried").alias("__gl_found"))
    return found.select(*map(col, rows.columns), *[F.col("__gl_found")[c].alias(c) for c in [*take, since]]).unionByName(
        rows.where(col(key).isNull() | col(at).isNull()), allowMissingColumns=True)
