"""Data-quality reports on graph inputs, taken before conversion.

They answer what the conversion would silently drop (null, dangling and
looping endpoints), what it would refuse (null or repeated node keys), and
where it will meet skew (hub degrees).  Each report is one or two
aggregations; endpoint lookups use :func:`graphloom.operators.joins.lookup_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.columns import col, comparable
from graphloom.functions.ordering import aggregation_tasks
from graphloom.operators.joins import lookup_hot_keys, lookup_join


def _keyset(nodes: DataFrame, alias: str, flag: str) -> DataFrame:
    key = nodes.columns[0]
    return (
        nodes.select(col(key).alias(alias))
        .where(F.col(alias).isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def mark_endpoints(edges: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """``edges`` plus ``__gl_s_ok`` / ``__gl_t_ok``: true where the endpoint
    equals a key of its node type exactly, null otherwise."""
    n_src = src_nodes.count()
    n_dst = dst_nodes.count()
    s_keys = _keyset(src_nodes, "__gl_sk", "__gl_s_ok")
    t_keys = _keyset(dst_nodes, "__gl_tk", "__gl_t_ok")
    e = edges.withColumn("__gl_sk", F.col("source")).withColumn("__gl_tk", F.col("target"))
    hot_sources, hot_targets = lookup_hot_keys(e, "__gl_sk", n_src), lookup_hot_keys(e, "__gl_tk", n_dst)
    tasks = aggregation_tasks(edges)
    e = lookup_join(e, "__gl_sk", s_keys, n_src, how="left", hot=hot_sources, tasks=tasks)
    e = lookup_join(e, "__gl_tk", t_keys, n_dst, how="left", hot=hot_targets, tasks=tasks)
    return e.drop("__gl_sk", "__gl_tk")


def self_loop_condition(edges: DataFrame):
    """Both endpoints non-null with equal raw values; never true when the
    key types cannot be compared (text against numbers)."""
    s_t = edges.schema["source"].dataType
    t_t = edges.schema["target"].dataType
    if not comparable(s_t, t_t):
        return F.lit(False)
    return F.col("source").isNotNull() & F.col("target").isNotNull() & (F.col("source") == F.col("target"))


def node_checks(name: str, nodes: DataFrame) -> DataFrame:
    """(table, check, rows) for null_key and duplicate_key."""
    key = nodes.columns[0]
    per_key = nodes.groupBy(col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_key"),
        F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0))
        .cast("long").alias("duplicate_key"),
    )
    return stats.select(
        F.lit(name).alias("table"),
        F.inline(F.array(
            F.struct(F.lit("null_key").alias("check"), F.coalesce("null_key", F.lit(0)).alias("rows")),
            F.struct(F.lit("duplicate_key").alias("check"), F.coalesce("duplicate_key", F.lit(0)).alias("rows")),
        )),
    )


def edge_checks(name: str, edges: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """(table, check, rows) for null_endpoint, dangling_source,
    dangling_target, self_loop and repeated_row."""
    marked = mark_endpoints(edges.select("source", "target"), src_nodes, dst_nodes)
    stats = marked.agg(
        F.count_if(F.col("source").isNull() | F.col("target").isNull()).alias("null_endpoint"),
        F.count_if(F.col("source").isNotNull() & F.col("__gl_s_ok").isNull()).alias("dangling_source"),
        F.count_if(F.col("target").isNotNull() & F.col("__gl_t_ok").isNull()).alias("dangling_target"),
        F.count_if(self_loop_condition(edges)).alias("self_loop"),
    )
    repeats = (
        edges.groupBy(*[col(c) for c in edges.columns])
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    )
    checks = ["null_endpoint", "dangling_source", "dangling_target", "self_loop"]
    a = stats.select(
        F.lit(name).alias("table"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in checks
        ])),
    )
    b = repeats.select(F.lit(name).alias("table"), F.lit("repeated_row").alias("check"),
                       F.col("repeated_row").alias("rows"))
    return a.unionByName(b)


def quarantine(edges: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """Every row the conversion would drop, unchanged, plus ``reason``: the
    first of null_endpoint, dangling, self_loop that applies."""
    marked = mark_endpoints(edges, src_nodes, dst_nodes)
    reason = (
        F.when(F.col("source").isNull() | F.col("target").isNull(), F.lit("null_endpoint"))
        .when(F.col("__gl_s_ok").isNull() | F.col("__gl_t_ok").isNull(), F.lit("dangling"))
        .when(self_loop_condition(edges), F.lit("self_loop"))
    )
    return (
        marked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*[col(c) for c in edges.columns], "reason")
    )


def hub_skew(etype: str, entries: DataFrame, dst_mapping: DataFrame) -> DataFrame:
    """entries, max_out_degree, max_in_degree, top_target (its key as text,
    the smallest key on ties) and top_share for one edge type's entries."""
    out_deg = entries.groupBy("csr_source").agg(F.count(F.lit(1)).alias("d"))
    in_deg = entries.groupBy("csr_target").agg(F.count(F.lit(1)).alias("d"))
    o = out_deg.agg(F.max("d").alias("max_out_degree"), F.sum("d").alias("entries"))
    i = in_deg.agg(F.max(F.struct(F.col("d"), (-F.col("csr_target")).alias("neg"))).alias("top"))
    row_o = o.collect()[0]
    row_i = i.collect()[0]
    spark = entries.sparkSession
    entries_n = int(row_o["entries"] or 0)
    if entries_n == 0:
        return spark.createDataFrame(
            [(etype, 0, None, None, None, None)],
            "edge_type string, entries long, max_out_degree long, max_in_degree long, "
            "top_target string, top_share double",
        )
    top_dense = -int(row_i["top"]["neg"])
    max_in = int(row_i["top"]["d"])
    key = dst_mapping.where(F.col("csr_index") == top_dense).select(
        F.col("original_node_id").cast("string").alias("top_target")
    )
    return key.select(
        F.lit(etype).alias("edge_type"),
        F.lit(entries_n).cast("long").alias("entries"),
        F.lit(int(row_o["max_out_degree"])).cast("long").alias("max_out_degree"),
        F.lit(max_in).cast("long").alias("max_in_degree"),
        "top_target",
        (F.lit(max_in) / F.lit(entries_n)).cast("double").alias("top_share"),
    )


def parallel_pairs(valid: DataFrame) -> DataFrame:
    """Ordered pairs with at least two valid rows: (source, target, rows,
    distinct_rows).  Two aggregations; repeated rows collapse map-side."""
    per_row = valid.groupBy(*[col(c) for c in valid.columns]).agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_row.groupBy("source", "target").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_pair.where(F.col("rows") >= 2)


def valid_edges(edges: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """Rows with both endpoints equal to keys of their node types and, for
    comparable keys, different raw values; columns unchanged."""
    marked = mark_endpoints(edges, src_nodes, dst_nodes)
    return marked.where(
        F.col("__gl_s_ok").isNotNull() & F.col("__gl_t_ok").isNotNull() & ~self_loop_condition(edges)
    ).select(*[col(c) for c in edges.columns])
