"""Key lookups that survive hot keys.

Edge tables are heavily skewed: one account can be the target of a tenth of
all follows, or far more.  A plain shuffle join sends every row of such a key
to one task.  ``lookup_join`` avoids that:

* a key table small enough to broadcast (its row count is known exactly) is
  broadcast, so the edge side is never shuffled;
* otherwise the frequent keys of the edge side are found in one pass with
  ``freqItems`` (a bounded superset of the keys above the support), their key
  rows (at most ``1 / support`` of them) are broadcast and joined map-side,
  and only the remaining rows take the shuffle join, where no key holds more
  than a partition's share.  AQE's skew-join split stays on as a second line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.columns import col
from graphloom.session import broadcast_row_limit, shuffle_partitions


def hot_keys(df: DataFrame, key: str, support: float | None = None) -> list:
    """Keys of ``df`` holding more than ``support`` of its rows.

    ``freqItems`` proposes a bounded superset in one pass; a second pass
    counts just those candidates (one group each, plus one for all other
    rows) and keeps the ones that really exceed the support."""
    spark = df.sparkSession
    if support is None:
        support = min(0.1, max(1e-4, 1.0 / (2 * max(1, shuffle_partitions(spark)))))
    row = df.select(col(key)).stat.freqItems([key], support).collect()[0]
    candidates = [k for k in (row[0] or []) if k is not None]
    if not candidates:
        return []
    tagged = F.when(col(key).isin(candidates), col(key))
    counts = df.groupBy(tagged.alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in counts)
    return [r["k"] for r in counts if r["k"] is not None and r["n"] > support * total]


def lookup_hot_keys(df: DataFrame, key: str, rows: int) -> list:
    """The ``hot`` argument of a lookup of ``key`` among ``rows`` rows.

    Where lookups follow each other, take all of them from the frame before the
    first: taken from a joined frame, they would run its joins twice more."""
    return [] if is_broadcast(df.sparkSession, rows) else hot_keys(df, key)


def is_broadcast(spark, rows: int) -> bool:
    """Whether a key table of ``rows`` rows is broadcast by lookup_join."""
    return rows <= broadcast_row_limit(spark)


def lookup_join(
    left: DataFrame,
    key: str,
    right: DataFrame,
    right_rows: int,
    how: str = "inner",
    hot: list | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join ``left`` to ``right`` on their common column ``key``.

    ``right`` must be unique on ``key`` (a node-key table) and have
    ``right_rows`` rows.  Only ``inner`` and ``left`` joins are supported.
    ``hot`` passes the frequent keys of ``left`` when they are already
    known (iterative jobs joining the same edge table every round).
    ``tasks`` shares a shuffle join among more tasks than the shuffle setting,
    so that their memory stays level as ``left`` grows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    spark = left.sparkSession
    if is_broadcast(spark, right_rows):
        return left.join(F.broadcast(right), key, how)
    if how == "left":
        # rows without a key match nothing and would all meet in one task
        empty = left.where(col(key).isNull())
        left = left.where(col(key).isNotNull())
        return _shuffled(left, key, right, how, hot, tasks).unionByName(empty, allowMissingColumns=True)
    return _shuffled(left, key, right, how, hot, tasks)


def _shuffled(left: DataFrame, key: str, right: DataFrame, how: str, hot: list | None, tasks: int) -> DataFrame:
    if hot is None:
        hot = hot_keys(left, key)
    is_hot = col(key).isin(hot)
    cold, keys = left.where(~is_hot) if hot else left, right
    if tasks > shuffle_partitions(left.sparkSession):
        # Spark keeps this number only if both sides have it
        cold, keys = cold.repartition(tasks, col(key)), keys.repartition(tasks, col(key))
    joined = cold.join(keys, key, how)
    if not hot:
        return joined
    return left.where(is_hot).join(F.broadcast(right.where(is_hot)), key, how).unionByName(joined)
