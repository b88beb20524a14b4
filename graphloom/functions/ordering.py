"""Global ordinals and running sums without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task, and
``monotonically_increasing_id`` alone is not dense.  Both helpers here use
two levels instead:

* ``ordinal`` range-partitions and sorts the rows, pins that layout with a
  reliable checkpoint, counts each partition (a table of one row per
  partition), turns the counts into offsets on the driver, and adds each
  row's index inside its partition.  The checkpoint makes the two passes see
  the same partitions; without it the range boundaries are sampled again and
  may differ.
* ``prefix_sum`` spreads positions ``0..n`` over fixed-width buckets,
  computes one total per bucket, and finishes with a running sum partitioned
  by bucket.  Buckets are range-partitioned, so the result comes out in
  position order and can be written without another shuffle.

The small per-partition and per-bucket tables are bounded by the partition
and bucket counts these helpers choose, which is why broadcasting them is
safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.session import byte_setting, checkpoint_root, shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def bucket_of(column: str, width: int) -> Column:
    """Integer bucket number ``column div width`` (exact for any long)."""
    return F.expr(f"`{column}` div {int(width)}")
MAX_SMALL_TABLE_ROWS = 200_000


MAX_RANGE_PARTITIONS = 100_000
_UNKNOWN_SIZE = 1 << 62
#: Input bytes per task where nearly every row is a group of its own.
GROUPED_BYTES = 16 << 20


def input_bytes(df: DataFrame) -> int:
    """Bytes of the inputs under ``df``'s plan, from the optimizer's leaf
    statistics (file sizes for file scans); leaves of unknown size count as
    nothing.  Planning only: nothing is executed."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    it = leaves.iterator()
    total = 0
    while it.hasNext():
        try:
            size = int(str(it.next().stats().sizeInBytes()))
        except Exception:
            size = 0
        if size < _UNKNOWN_SIZE:
            total += size
    return total


def range_partitions(df: DataFrame, hint: int | None = None) -> int:
    """Partition count for a range shuffle of ``df``: the shuffle setting,
    or more when the inputs exceed one ``spark.sql.files.maxPartitionBytes``
    split per partition, so partitions stay near split size as data grows."""
    spark = df.sparkSession
    if hint:
        return max(1, int(hint))
    split = byte_setting(spark, "spark.sql.files.maxPartitionBytes", "134217728")
    by_size = -(-input_bytes(df) // max(split, 1))
    return int(min(MAX_RANGE_PARTITIONS, max(1, shuffle_partitions(spark), by_size)))


def aggregation_tasks(df: DataFrame) -> int:
    """Partition count for grouping ``df`` by keys that hardly repeat: the
    shuffle setting, or more when the inputs exceed ``GROUPED_BYTES`` each.
    A task then keeps about as many groups however large the inputs are."""
    return int(min(MAX_RANGE_PARTITIONS, max(1, shuffle_partitions(df.sparkSession), -(-input_bytes(df) // GROUPED_BYTES))))


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    if len(rows) > MAX_SMALL_TABLE_ROWS:
        raise ValueError(f"lookup table of {len(rows)} rows is too large to broadcast")
    return spark.createDataFrame(rows, schema)


class NotUniqueError(ValueError):
    """An ordinal asked to be unique on a column found nulls or repeats."""


def ordinal(
    df: DataFrame,
    order_by: list[Column],
    name: str = "pos",
    num_partitions: int | None = None,
    unique: str | None = None,
) -> tuple[DataFrame, int]:
    """Add a dense 0-based position ``name`` following ``order_by``.

    Returns the frame and its row count.  The frame is range-partitioned and
    sorted by ``order_by``: partition ``k`` holds positions before those of
    partition ``k + 1``, so writing it keeps the order.  Ties keep an
    arbitrary but fixed order (the checkpoint freezes it).

    ``unique`` names a column (the leading sort key) that must be non-null
    and distinct.  Range partitioning puts equal values in one partition, so
    the per-partition count pass checks it too, and :class:`NotUniqueError`
    is raised on a violation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = range_partitions(df, num_partitions)
    laid_out = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    pinned = laid_out.checkpoint(eager=True)
    tagged = pinned.withColumn("__gl_mid", F.monotonically_increasing_id())
    part_col = F.shiftright(F.col("__gl_mid"), 33)
    if unique is not None and _arrow_comparable(pinned.schema[unique].dataType):
        rows = adjacent_key_stats(pinned, unique)
        if any(r["nulls"] or r["repeats"] for r in rows):
            raise NotUniqueError(f"column {unique} has null or repeated values")
        counts = sorted((int(r["part"]), int(r["n"])) for r in rows if r["n"])
    else:
        aggs = [F.count(F.lit(1)).alias("__gl_n")]
        if unique is not None:
            u = F.col(f"`{unique}`")
            aggs += [F.count(u).alias("__gl_nn"), F.count_distinct(u).alias("__gl_nd")]
        rows = tagged.groupBy(part_col.alias("__gl_part")).agg(*aggs).collect()
        if unique is not None:
            bad = [r for r in rows if not (r["__gl_n"] == r["__gl_nn"] == r["__gl_nd"])]
            if bad:
                raise NotUniqueError(f"column {unique} has null or repeated values")
        counts = sorted((int(r["__gl_part"]), int(r["__gl_n"])) for r in rows)
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    if not offsets:
        out = tagged.withColumn(name, F.lit(None).cast("long"))
        return out.drop("__gl_mid"), 0
    table = _small_table(spark, offsets, "__gl_part long, __gl_off long")
    with_off = tagged.withColumn("__gl_part", part_col).join(
        F.broadcast(table), "__gl_part", "inner"
    )
    out = with_off.withColumn(
        name, F.col("__gl_off") + F.col("__gl_mid").bitwiseAND(F.lit(_LOW_BITS))
    ).drop("__gl_mid", "__gl_part", "__gl_off")
    cols = [name] + [c for c in out.columns if c != name]
    return out.select(*cols), running


def _arrow_comparable(dt) -> bool:
    from pyspark.sql import types as T

    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.StringType,
                           T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType,
                           T.FloatType, T.DoubleType, T.BooleanType, T.BinaryType))


def adjacent_key_stats(pinned: DataFrame, key: str) -> list:
    """Per partition of a range-partitioned, sorted frame: rows, null keys
    and keys equal to their predecessor.  Equal keys always share a
    partition and sit side by side, so one narrow pass (Arrow compute on the
    key column, no shuffle) finds every repeat; one row per partition comes
    back."""

    def stats(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        n = nulls = repeats = 0
        last = None
        for rb in batches:
            col = rb.column(0)
            size = len(col)
            if size == 0:
                continue
            n += size
            nulls += col.null_count
            if size > 1:
                eq = pc.equal(col.slice(1), col.slice(0, size - 1))
                repeats += int(pc.sum(pc.cast(pc.fill_null(eq, False), pa.int64())).as_py() or 0)
            first = col[0].as_py()
            if last is not None and first is not None and first == last:
                repeats += 1
            last = col[size - 1].as_py()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([n], pa.int64()),
             pa.array([nulls], pa.int64()), pa.array([repeats], pa.int64())],
            names=["part", "n", "nulls", "repeats"],
        )

    out = pinned.select(F.col(f"`{key}`")).mapInArrow(stats, "part long, n long, nulls long, repeats long")
    return out.collect()


def bucket_width(n_positions: int, spark: SparkSession, per_bucket_floor: int = 1024) -> int:
    """Width of a position bucket: about four buckets per shuffle partition,
    never narrower than ``per_bucket_floor`` and never more than
    ``MAX_SMALL_TABLE_ROWS`` buckets."""
    target = max(1, 4 * shuffle_partitions(spark))
    width = max(per_bucket_floor, math.ceil(max(n_positions, 1) / target))
    width = max(width, math.ceil(max(n_positions, 1) / MAX_SMALL_TABLE_ROWS))
    return int(width)


def prefix_sum(
    spark: SparkSession,
    counts: DataFrame,
    key: str,
    value: str,
    n: int,
    name: str = "ptr",
) -> tuple[DataFrame, int]:
    """Row pointers over positions ``0..n``, and the total of ``value``.

    ``counts`` holds (``key``, ``value``) with ``key`` in ``[0, n)``; keys may
    repeat and missing keys count as zero.  The result has one row per
    position ``pos`` in ``0..n`` with ``name`` = sum of ``value`` over keys
    below ``pos``, range-partitioned in position order.  The total comes
    from the per-bucket sums, so it costs no extra pass.
    """
    width = bucket_width(n + 1, spark)
    n_buckets = (n + width) // width
    contrib = counts.select(
        (F.col(key).cast("long") + 1).alias("pos"),
        F.col(value).cast("long").alias("__gl_w"),
        F.lit(0).alias("__gl_kind"),
    ).withColumn("__gl_bucket", bucket_of("pos", width))
    totals = (
        contrib.groupBy("__gl_bucket").agg(F.sum("__gl_w").alias("__gl_t")).collect()
    )
    totals = dict((int(r["__gl_bucket"]), int(r["__gl_t"])) for r in totals)
    offs, running = [], 0
    for b in range(n_buckets):
        offs.append((b, running))
        running += totals.get(b, 0)
    table = _small_table(spark, offs, "__gl_bucket long, __gl_off long")
    slot_parts = max(1, min(n_buckets, 2 * shuffle_partitions(spark)))
    slots = (
        spark.range(0, n + 1, numPartitions=slot_parts)
        .select(
            F.col("id").alias("pos"),
            F.lit(0).cast("long").alias("__gl_w"),
            F.lit(1).alias("__gl_kind"),
        )
        .withColumn("__gl_bucket", bucket_of("pos", width))
    )
    both = slots.unionByName(contrib)
    parts = max(1, min(n_buckets, max(shuffle_partitions(spark), 1)))
    laid_out = both.repartitionByRange(parts, "__gl_bucket")
    w = (
        Window.partitionBy("__gl_bucket")
        .orderBy("pos", "__gl_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run = laid_out.withColumn("__gl_run", F.sum("__gl_w").over(w)).where(
        F.col("__gl_kind") == 1
    )
    out = run.join(F.broadcast(table), "__gl_bucket", "inner").select(
        "pos", (F.col("__gl_off") + F.col("__gl_run")).alias(name)
    )
    return out, running


def owner_of_positions(
    spark: SparkSession,
    indptr: DataFrame,
    entries: DataFrame,
    n_nodes: int,
    n_entries: int,
    owner: str = "csr_source",
) -> DataFrame:
    """Interval lookup: the node owning each entry position.

    ``indptr`` has (``pos``, ``ptr``) for positions ``0..n_nodes``;
    ``entries`` has a ``pos`` column in ``[0, n_entries)``.  Entry ``j``
    belongs to the node ``i`` with ``ptr(i) <= j < ptr(i + 1)``, which is the
    largest ``i < n_nodes`` with ``ptr(i) <= j``.  Nodes sharing a pointer
    value (empty ranges) collapse to their largest index first, so each
    bucket of entry positions holds at most ``width`` pointer rows however
    many empty nodes there are.  The result keeps all ``entries`` columns and
    adds ``owner``; it is range-partitioned by entry position.
    """
    width = bucket_width(n_entries + 1, spark)
    n_buckets = (n_entries + width) // width
    starts = (
        indptr.where(F.col("pos") < n_nodes)
        .groupBy(F.col("ptr").alias("__gl_key"))
        .agg(F.max("pos").alias("__gl_owner"))
        .where(F.col("__gl_key") < n_entries)
        .withColumn("__gl_bucket", bucket_of("__gl_key", width))
    )
    last_per_bucket = starts.groupBy("__gl_bucket").agg(
        F.max("__gl_owner").alias("__gl_m")
    ).collect()
    last = dict((int(r["__gl_bucket"]), int(r["__gl_m"])) for r in last_per_bucket)
    carry, running = [], -1
    for b in range(n_buckets):
        carry.append((b, running))
        running = max(running, last.get(b, -1))
    table = _small_table(spark, carry, "__gl_bucket long, __gl_carry long")
    entry_cols = entries.columns
    ent = entries.select(
        F.col("pos").alias("__gl_key"),
        F.lit(None).cast("long").alias("__gl_owner"),
        F.lit(1).alias("__gl_kind"),
        F.struct(*[F.col(c) for c in entry_cols]).alias("__gl_row"),
    ).withColumn("__gl_bucket", bucket_of("__gl_key", width))
    strt = starts.select(
        "__gl_key",
        "__gl_owner",
        F.lit(0).alias("__gl_kind"),
        F.lit(None).cast(ent.schema["__gl_row"].dataType).alias("__gl_row"),
        "__gl_bucket",
    )
    both = strt.unionByName(ent)
    parts = max(1, min(n_buckets, max(shuffle_partitions(spark), 1)))
    w = (
        Window.partitionBy("__gl_bucket")
        .orderBy("__gl_key", "__gl_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run = (
        both.repartitionByRange(parts, "__gl_bucket")
        .withColumn("__gl_run", F.max("__gl_owner").over(w))
        .where(F.col("__gl_kind") == 1)
    )
    out = run.join(F.broadcast(table), "__gl_bucket", "inner").select(
        F.greatest(F.coalesce(F.col("__gl_run"), F.lit(-1)), F.col("__gl_carry")).alias(owner),
        "__gl_row.*",
    )
    return out


def prefix_max_before(
    spark: SparkSession,
    values: DataFrame,
    key: str,
    value: str,
    n: int,
    name: str = "before",
) -> DataFrame:
    """Exclusive running maximum over positions: (``key``, ``name``) for key
    in ``0..n-1`` with the largest ``value`` at keys below it (null if none).

    ``values`` has one row per key.  Two levels like :func:`prefix_sum`:
    per-bucket maxima go to the driver (one row per bucket), their running
    maximum comes back as a broadcast carry, and a window partitioned by
    bucket finishes inside each bucket.
    """
    width = bucket_width(n, spark)
    n_buckets = max(1, (n + width - 1) // width)
    v = values.select(F.col(key).alias("__gl_k"), F.col(value).alias("__gl_v")).withColumn(
        "__gl_bucket", bucket_of("__gl_k", width)
    )
    tops = {int(r[0]): r[1] for r in v.groupBy("__gl_bucket").agg(F.max("__gl_v")).collect()}
    carry, running = [], None
    for b in range(n_buckets):
        carry.append((b, running))
        t = tops.get(b)
        if t is not None and (running is None or t > running):
            running = t
    vtype = values.schema[value].dataType.simpleString()
    table = _small_table(spark, carry, f"__gl_bucket long, __gl_carry {vtype}")
    parts = max(1, min(n_buckets, shuffle_partitions(spark)))
    w = (
        Window.partitionBy("__gl_bucket")
        .orderBy("__gl_k")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run = v.repartitionByRange(parts, "__gl_bucket").withColumn("__gl_run", F.max("__gl_v").over(w))
    return run.join(F.broadcast(table), "__gl_bucket").select(
        F.col("__gl_k").alias(key), F.greatest("__gl_carry", "__gl_run").alias(name)
    )
