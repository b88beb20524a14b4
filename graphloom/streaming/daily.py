"""Streaming count of follows per event day under a two-day watermark,
with rows that arrive too late counted instead of silently lost.

Policy, per row r: M is the largest event time among rows that arrived
strictly earlier (by arrival time), W = M - delay; r belongs to the day of
its event time and is late when that day has ended by W.  The policy is
applied exactly inside every micro-batch — arrival-time groups are ranked
with a distributed ordinal and an exclusive running maximum — and carried
across batches in a three-value state.  Rows must arrive in arrival-time order
(ties may span batches); an arrival time is then never older than one
already seen.  Per-day totals are kept in a small
versioned state table; a day's final count is emitted once, when its day
has ended by the watermark.  Each batch commits its state under its batch
id last, and a batch already committed is skipped, so restarts never count
twice.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.functions.ordering import ordinal, prefix_max_before


def _max(*xs):
    xs = [x for x in xs if x is not None]
    return max(xs) if xs else None


def parse(s: str | None) -> datetime | None:
    return None if s is None else datetime.fromisoformat(s)


def _iso(d: datetime | None) -> str | None:
    return None if d is None else d.isoformat()


class DailyWatermarkCounter:
    """``foreachBatch`` function keeping per-day counts under ``state_dir``."""

    def __init__(self, state_dir: str, event_time: str = "created_at", arrival: str = "ingested_at",
                 delay_days: int = 2):
        self.state_dir = state_dir.rstrip("/")
        self.event_time = event_time
        self.arrival = arrival
        self.delay_days = delay_days

    # ---------------------------------------------------------------- state
    def _commit_path(self, batch_id: int) -> str:
        return f"{self.state_dir}/commits/{batch_id:010d}.json"

    def last_commit(self, spark: SparkSession) -> dict | None:
        names = [n for n in fs.list_names(spark, f"{self.state_dir}/commits") if n.endswith(".json")]
        if not names:
            return None
        return json.loads(fs.read_text(spark, f"{self.state_dir}/commits/{max(names)}"))

    def days(self, spark: SparkSession) -> DataFrame:
        """Current per-day state: day, follows, late_dropped, emitted."""
        last = self.last_commit(spark)
        if last is None:
            return spark.createDataFrame([], "day date, follows long, late_dropped long, emitted boolean")
        return spark.read.parquet(last["days"])

    def emitted(self, spark: SparkSession) -> DataFrame:
        """Days whose final count has been emitted: (day, follows)."""
        path = f"{self.state_dir}/emitted"
        if not fs.list_names(spark, path):
            return spark.createDataFrame([], "day date, follows long")
        return spark.read.parquet(path + "/*.parquet")

    # ---------------------------------------------------------------- batch
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if fs.exists(spark, self._commit_path(batch_id)):
            return
        last = self.last_commit(spark) or {"lt_max": None, "last_arrival": None, "last_max": None}
        ts = "timestamp_ntz"
        lt_max = last["lt_max"]
        last_arrival = last["last_arrival"]
        last_max = last["last_max"]
        per_arrival = batch.groupBy(self.arrival).agg(F.max(self.event_time).alias("mc"))
        ranked, k = ordinal(per_arrival, [F.col(self.arrival).asc()], name="__gl_p")
        if k == 0:
            self._commit(spark, batch_id, last, self.days(spark))
            return
        before = prefix_max_before(spark, ranked.select("__gl_p", "mc"), "__gl_p", "mc", k)
        def lit(v):
            return F.lit(v).cast(ts)

        carry = (
            F.when(F.lit(last_arrival).isNull(), F.lit(None).cast(ts))
            .when(F.col(self.arrival) == lit(last_arrival), lit(lt_max))
            .otherwise(F.greatest(lit(lt_max), lit(last_max)))
        )
        m = ranked.join(before, "__gl_p").select(
            self.arrival, F.greatest(carry, F.col("before")).alias("__gl_M")
        )
        rows = batch.select(self.event_time, self.arrival).join(m, self.arrival)
        day = F.to_date(self.event_time)
        end = F.date_add(day, 1).cast(ts)
        late = F.col("__gl_M").isNotNull() & (end <= F.col("__gl_M") - F.expr(f"INTERVAL {self.delay_days} DAYS"))
        per_day = rows.groupBy(day.alias("day")).agg(
            F.count_if(~late).cast("long").alias("f"), F.count_if(late).cast("long").alias("l")
        )
        old = self.days(spark)
        merged = old.join(per_day, "day", "full_outer").select(
            "day",
            (F.coalesce("follows", F.lit(0)) + F.coalesce("f", F.lit(0))).alias("follows"),
            (F.coalesce("late_dropped", F.lit(0)) + F.coalesce("l", F.lit(0))).alias("late_dropped"),
            F.coalesce("emitted", F.lit(False)).alias("emitted"),
        )
        top = ranked.agg(F.max(self.arrival).alias("L")).collect()[0]["L"]
        stats = ranked.agg(
            F.max(F.when(F.col(self.arrival) < F.lit(top), F.col("mc"))).alias("lt"),
            F.max(F.when(F.col(self.arrival) == F.lit(top), F.col("mc"))).alias("at"),
        ).collect()[0]
        if last_arrival is not None and parse(last_arrival) == top:
            new_lt, new_at = parse(lt_max), _max(parse(last_max), stats["at"])
        else:
            new_lt, new_at = _max(parse(lt_max), parse(last_max), stats["lt"]), stats["at"]
        high = _max(new_lt, new_at)
        closing = F.lit(False)
        if high is not None:
            closing = F.date_add(F.col("day"), 1).cast(ts) <= (F.lit(high).cast(ts) - F.expr(f"INTERVAL {self.delay_days} DAYS"))
        merged = merged.withColumn("__gl_close", ~F.col("emitted") & closing).checkpoint(eager=True)
        out = f"{self.state_dir}/emitted/{batch_id:010d}.parquet"
        if not fs.exists(spark, out):
            merged.where("__gl_close").select("day", "follows").write.parquet(out)
            fs.record_made(spark, out)
        state = merged.select("day", "follows", "late_dropped", (F.col("emitted") | F.col("__gl_close")).alias("emitted"))
        self._commit(spark, batch_id, {"lt_max": _iso(new_lt), "last_arrival": _iso(top), "last_max": _iso(new_at)}, state)

    def _commit(self, spark: SparkSession, batch_id: int, carry: dict, days: DataFrame) -> None:
        path = f"{self.state_dir}/days/{batch_id:010d}.parquet"
        if not fs.exists(spark, path):
            days.write.parquet(path)
            fs.record_made(spark, path)
        record = dict(carry, days=path, batch=batch_id)
        fs.mkdirs(spark, f"{self.state_dir}/commits")
        fs.write_bytes(spark, self._commit_path(batch_id), json.dumps(record).encode("utf-8"))


def run_daily(stream: DataFrame, counter: DailyWatermarkCounter, checkpoint: str, name: str) -> None:
    """Run the counter over everything available now; offsets are tracked
    under ``checkpoint``."""
    q = (
        stream.writeStream.foreachBatch(counter)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
