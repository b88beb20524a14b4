"""Merging new edges into a stored CSR, once per batch.

A merge decodes the stored entries of one edge type to dense ids, adds the
new rows encoded with the stored mappings (node sets are fixed), and writes
the row pointers and column array again — equal to a full rebuild over all
rows.  The combined entries are pinned with a reliable checkpoint before
anything is replaced, since the old tables are inputs.  New tables are staged
and swapped in together with a commit marker per batch id.  A merge first
finishes a swap that an earlier run left half done, then skips a batch whose
marker exists, so a repeated or restarted merge never applies a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.functions.columns import col
from graphloom.model import NodeEncoding
from graphloom.operators.csr import build_indptr, drop_self_loops, encode_edges, sorted_indices, symmetrize
from graphloom.operators.decode import edge_properties_of, expand_csr
from graphloom.sinks.csr_writer import write_ordered
from graphloom.sinks.swap import finish_swaps, new_staging, publish
from graphloom.sources.csr_store import read_csr


def _encoding(store, node_type: str) -> NodeEncoding:
    mapping = store.mappings[node_type].drop("pos")
    return NodeEncoding(nodes=store.nodes.get(node_type), mapping=mapping,
                        count=store.mapping_counts[node_type], key="original_node_id")


def commit_marker(prefix: str, etype: str, batch_id: str) -> str:
    """File below the CSR folder that tells an applied batch."""
    return f"_commits/{prefix}_{etype}/{batch_id}"


def merge_edges(
    spark: SparkSession,
    csr_dir: str,
    prefix: str,
    etype: str,
    delta: DataFrame,
    batch_id: str,
    self_loops: str = "raw_id",
) -> bool:
    """Merge ``delta`` (rows of edge type ``etype`` with the stored
    property columns) into the CSR at ``csr_dir``; returns False when the
    batch was applied before."""
    finish_swaps(spark, csr_dir)
    marker = commit_marker(prefix, etype, batch_id)
    if fs.exists(spark, f"{csr_dir}/{marker}"):
        return False
    store = read_csr(spark, csr_dir, prefix)
    f, t = store.endpoints[etype]
    src, dst = _encoding(store, f), _encoding(store, t)
    props = edge_properties_of(store, etype)
    new = encode_edges(drop_self_loops(delta.select("source", "target", *[col(p) for p in props]),
                                       self_loops, same_type=(f == t)), src, dst, props)
    if not store.metadata.get("directed", True):
        new = symmetrize(new, props)
    old = expand_csr(spark, store.indptr[etype], store.indices[etype], src.count,
                     store.indices_counts[etype]).select(
        "csr_source", F.col("target").alias("csr_target"), *[col(p) for p in props])
    entries = old.unionByName(new).checkpoint(eager=True)
    indptr, count = build_indptr(spark, entries, src.count)
    staging = new_staging(spark, csr_dir)
    write_ordered(indptr, f"{staging}/{prefix}_indptr_{etype}.parquet")
    write_ordered(sorted_indices(entries, props), f"{staging}/{prefix}_indices_{etype}.parquet")
    n_edges = int(store.metadata.get("n_edges", 0)) - store.indices_counts[etype] + count
    meta = spark.createDataFrame(
        [(int(store.metadata.get("n_nodes", 0)), n_edges, bool(store.metadata.get("directed", True)))],
        "n_nodes long, n_edges long, directed boolean",
    )
    meta.coalesce(1).write.parquet(f"{staging}/{prefix}_metadata.parquet")
    publish(spark, csr_dir, staging, marker=marker)
    return True
