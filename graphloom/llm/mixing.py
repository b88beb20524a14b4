"""Mix sources to target weights: how many words of each document to take.

Every source gets a budget of words.  A source smaller than its budget is
repeated: whole epochs first, then documents in random order up to the exact
budget.  Random keys put the documents in that order, prefix sums of their
sizes find the cut.

The prefix sums have two levels.  Sizes are added up per source and range of
keys, and a running sum over those ranges finds the one in which the budget
ends.  Only that range is sorted, so the largest source costs no more than one
pass and never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.columns import shielded
from graphloom.session import checkpoint_root

MOST_EPOCHS = 3
KEY_RANGES = 4096
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, name: str, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: ``weights`` dealt in turn to ``name`` by code point, null last.

    Binary order of UTF-8 is code-point order.  Sources are counted per
    leading byte first, so no single task sorts them all."""
    lead = sources.withColumn("_lead", F.when(F.col(name).isNull(), 256).otherwise(
        F.coalesce(F.conv(F.substring(F.hex(F.encode(F.col(name), "UTF-8")), 1, 2), 16, 10).cast("int"), F.lit(-1))))
    before = Window.orderBy("_lead").rowsBetween(Window.unboundedPreceding, -1)  # 258 rows at most
    shifts = lead.groupBy("_lead").count().select("_lead", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("_lead").orderBy(F.asc_nulls_last(name))
    place = F.pmod(F.row_number().over(inside) - 1 + F.col("_shift"), F.lit(len(weights))).cast("int")
    ranked = lead.join(F.broadcast(shifts), "_lead")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).drop("_lead", "_shift")


def capped_targets(sources: DataFrame, most: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight).

    The targets add up to all sizes and follow the weights.  A target stops at
    ``most`` times its source's size, and the excess goes to the others by
    weight until none is above.  Each round reads sums only."""
    cap = F.col("source_size") * most
    per_weight = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(per_weight)
        total, held, free = sources.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, cap)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not total or not free or (share := (total - held) / free) <= per_weight:
            break
        per_weight = share
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(per_weight))))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for each of ``docs``.

    ``taken`` counts words with repeats and is at most ``most`` times ``size``.
    The last document of a source's budget may be taken in part.  Null sources
    are one source, texts that are null or without words have size 0 and are
    not taken, repeated rows count each, and an empty table gives no rows.
    The keys come from the seed and the row, so reruns agree."""
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count("text").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
    sized = sized.withColumn("_range", F.shiftrightunsigned("_key", 52).cast("int")).checkpoint()
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    sources = ranges.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    budgets = capped_targets(cyclic_weights(sources, "source", weights).checkpoint(), most)
    # the tail is what the budget holds beyond whole epochs
    whole = F.col("source_size") > 0
    budgets = budgets.withColumn("_epochs", F.when(whole, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    budgets = budgets.withColumn("_tail", F.when(whole, F.floor("target") - F.col("_epochs") * F.col("source_size")).otherwise(0))

    upto = Window.partitionBy("source").orderBy("_range")
    ends = ranges.withColumn("_end", F.sum("_sum").over(upto)).withColumnRenamed("source", "_s")
    same = F.col("_s").eqNullSafe(F.col("source"))
    cut = budgets.join(ends, same & (F.col("_end") > F.col("_tail")), "left").groupBy(
        "source", "source_size", "target", "_epochs", "_tail").agg(
        F.min(F.struct(F.col("_range").alias("at"), (F.col("_end") - F.col("_sum")).alias("before"))).alias("_cut"))
    rows = sized.withColumnRenamed("source", "_s").join(F.broadcast(cut) if _few(cut) else cut, same)

    at = F.coalesce(F.col("_cut.at"), F.lit(KEY_RANGES))
    outside = rows.where(F.col("_range") != at).withColumn(
        "_part", F.when(F.col("_range") < at, F.col("size")).otherwise(0))
    order = Window.partitionBy("source").orderBy("_key", "doc_id", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") + F.col("_cut.before")
    inside = rows.where(F.col("_range") == at).withColumn(
        "_part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("_tail") - start)))
    return outside.unionByName(inside).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("_epochs") * F.col("size") + F.col("_part")).cast("long").alias("taken"))


def _few(sources: DataFrame, most: int = 50_000) -> bool:
    """Whether the table has so few rows that every task may hold it."""
    return sources.limit(most + 1).count() <= most


def repeat_documents(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` as the mix takes them: each as often as its words are taken,
    rounded to whole documents.  Columns stay as they are."""
    return shielded(docs, ("doc_id", "text", "source"), lambda some: _repeated(some, **options))


def _repeated(docs: DataFrame, **options: object) -> DataFrame:
    taken = mix(docs, **options).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    taken = taken.where("_times > 0").groupBy("_id", "_size").agg(F.max("_times").alias("_times"))
    joined = docs.withColumn("_n", word_count("text")).join(
        taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_n") == F.col("_size")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)
