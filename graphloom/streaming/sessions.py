"""Sessions of activity from a stream, whatever order its rows arrive in.

A session of a key ends where more than a given gap passes before its next row.
Late rows may extend sessions or join two into one, so no session is ever
final.  That rules out a watermark, and keeping every session open in executor
memory would not scale.  Time is cut into slots one gap long instead: two rows
of a slot are always closer than the gap and so share a session.  Each
micro-batch is reduced to one row per key, slot and member and appended to a
table.  Sessions are put together from the slots when they are asked for.

A key has at most one row per slot when sessions are cut, however busy it is.
Micro-batches are numbered: one that is repeated after a failure appends rows
that are already there, and these count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.functions.columns import col


def _slot(time: Column, gap: int) -> Column:
    """Number of the slot of ``gap`` seconds that holds a time without zone."""
    seconds = F.unix_date(F.to_date(time)) * F.lit(86400).cast("long") + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.floor(seconds / gap)


class SessionStore:
    """``foreachBatch`` function that keeps the slots of a stream in ``folder``.

    ``key``, ``member`` and ``time`` name columns; ``time`` holds timestamps
    without time zone and ``gap`` is in seconds.  Rows in which one of the
    three is null belong to no session.  A store goes with the stream
    checkpoint that numbers its batches: use both together or neither."""

    def __init__(self, folder: str, key: str, member: str, time: str, gap: int = 86400):
        if gap < 1:
            raise ValueError("gap must be at least a second")
        self.slots = folder.rstrip("/") + "/slots"
        self.key, self.member, self.time, self.gap = key, member, time, gap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(col(self.key).alias("key"), col(self.member).alias("member"), col(self.time).alias("time"))
        rows.dropna().groupBy("key", _slot(F.col("time"), self.gap).alias("slot"), "member").agg(
            F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("rows")
        ).withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.slots)

    def sessions(self, spark: SparkSession) -> DataFrame:
        """(key, session_start, session_end, rows, members) of all rows so far;
        ``members`` counts different ones.  Fails before the first batch."""
        if not fs.exists(spark, self.slots):
            raise FileNotFoundError(f"no batch has been stored in {self.slots}")
        stored = spark.read.parquet(self.slots).distinct()
        slots = stored.groupBy("key", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        in_time = Window.partitionBy("key").orderBy("slot")
        pause = F.col("first") > F.lag("last").over(in_time) + F.make_dt_interval(secs=F.lit(self.gap))
        placed = slots.withColumn("pause", F.coalesce(pause, F.lit(False)).cast("int")).select(
            "key", "slot", F.sum("pause").over(in_time).alias("session"))
        per_member = stored.join(placed, ["key", "slot"]).groupBy("key", "session", "member").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
        return per_member.groupBy("key", "session").agg(
            F.min("first").alias("session_start"), F.max("last").alias("session_end"),
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("members")).drop("session")


def run_sessions(stream: DataFrame, store: SessionStore, checkpoint: str, name: str) -> None:
    """Add everything available now to ``store``; waits for the end."""
    stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).queryName(name).trigger(
        availableNow=True).start().awaitTermination()
