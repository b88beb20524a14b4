"""Erasing nodes from a stored CSR without building it anew.

The remaining nodes keep their order, so a node's new dense id is its old one
less the number of erased ids before it, and entries keep their order too.
Nothing is sorted by key again: tables are filtered, renumbered and written in
the order in which they were stored.  Edge types that don't touch the node type
are left as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import col
from graphloom.functions.ordering import prefix_sum, range_partitions
from graphloom.operators.csr import build_indptr
from graphloom.operators.decode import edge_properties_of, expand_csr
from graphloom.operators.joins import lookup_join
from graphloom.sinks.csr_writer import write_ordered
from graphloom.sinks.swap import finish_swaps, new_staging, publish
from graphloom.sources.csr_store import StoredCsr, read_csr


@dataclass(frozen=True)
class Erasure:
    """How many nodes went, and the folder that still holds the old tables if
    an earlier run had written them: delete it to complete the erasure."""

    nodes: int
    remains: str | None = None


def _in_order(df: DataFrame) -> DataFrame:
    return df.repartitionByRange(range_partitions(df), "pos")


def erase_nodes(spark: SparkSession, csr_dir: str, prefix: str, node_type: str, erased: Column) -> Erasure:
    """Erase the nodes of ``node_type`` for which ``erased``, a condition on
    their stored columns, is true, together with all entries from or to them.

    The stored tables then equal a conversion of the graph without those
    nodes.  If no node qualifies, nothing is written."""
    csr_dir = csr_dir.rstrip("/")
    finish_swaps(spark, csr_dir)
    store = read_csr(spark, csr_dir, prefix)
    nodes, n = store.nodes[node_type], store.node_counts[node_type]
    marked = nodes.select("pos", F.coalesce(erased, F.lit(False)).alias("gone")).checkpoint()
    gone = marked.where("gone").withColumn("one", F.lit(1))
    before, total = prefix_sum(spark, gone, "pos", "one", n, name="before")
    if not total:
        return Erasure(0)
    left = marked.where("not gone").join(before, "pos").select(
        F.col("pos").alias("old"), (F.col("pos") - F.col("before")).alias("new")).checkpoint()
    staging = new_staging(spark, csr_dir)

    kept = nodes.join(left.select(F.col("old").alias("pos")), "pos", "left_semi")
    write_ordered(_in_order(kept), f"{staging}/{prefix}_{store.node_tables[node_type]}.parquet")
    mapping = store.mappings[node_type].join(left.withColumnRenamed("old", "pos"), "pos").select(
        "pos", F.col("new").alias("csr_index"), "original_node_id")
    write_ordered(_in_order(mapping), f"{staging}/{prefix}_mapping_{node_type}.parquet")

    lost = 0
    for etype, ends in store.endpoints.items():
        if node_type not in ends:
            continue
        entries = _renumbered(spark, store, etype, node_type, left, n - total).checkpoint()
        sources = store.mapping_counts[ends[0]] - (total if ends[0] == node_type else 0)
        indptr, count = build_indptr(spark, entries, sources)
        lost += store.indices_counts[etype] - count
        write_ordered(indptr, f"{staging}/{prefix}_indptr_{etype}.parquet")
        write_ordered(_in_order(entries.drop("csr_source")), f"{staging}/{prefix}_indices_{etype}.parquet")
    directed = bool(store.metadata["directed"])
    spark.createDataFrame(
        [(int(store.metadata["n_nodes"]) - total, int(store.metadata["n_edges"]) - lost, directed)],
        "n_nodes long, n_edges long, directed boolean").coalesce(1).write.parquet(f"{staging}/{prefix}_metadata.parquet")
    return Erasure(total, publish(spark, csr_dir, staging))


def _renumbered(spark: SparkSession, store: StoredCsr, etype: str, node_type: str, left: DataFrame, n_left: int) -> DataFrame:
    """(pos, csr_source, target, <properties>) of the entries between
    remaining nodes, under their new ids and at their old positions."""
    f, t = store.endpoints[etype]
    entries = expand_csr(spark, store.indptr[etype], store.indices[etype], store.mapping_counts[f], store.indices_counts[etype])
    for end, kind in (("csr_source", f), ("target", t)):
        if kind == node_type:
            ids = left.select(F.col("old").alias(end), F.col("new").alias("__gl_new"))
            entries = lookup_join(entries, end, ids, n_left).drop(end).withColumnRenamed("__gl_new", end)
    return entries.select("pos", "csr_source", "target", *[col(p) for p in edge_properties_of(store, etype)])


def stored_degrees(store: StoredCsr, node_type: str) -> DataFrame:
    """(csr_index, original_node_id, <edge type>...): the stored outgoing
    entries of every node, one column per edge type that starts there."""
    out = store.mappings[node_type].drop("pos")
    for etype, (f, _) in sorted(store.endpoints.items()):
        if f != node_type:
            continue
        start = store.indptr[etype].select(F.col("pos").alias("csr_index"), F.col("ptr").alias("__gl_start"))
        end = store.indptr[etype].select((F.col("pos") - 1).alias("csr_index"), F.col("ptr").alias("__gl_end"))
        degrees = start.join(end, "csr_index").select("csr_index", (F.col("__gl_end") - F.col("__gl_start")).alias(etype))
        out = out.join(degrees, "csr_index")
    return out
