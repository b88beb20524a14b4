"""CSR back to edges, and the checks of a stored CSR.

``expand_csr`` finds each entry's owning node with a bucketed interval
lookup (no nested-loop join, no per-node ``sequence``, so a hub's range is
spread over many tasks); ``decode_edges`` maps dense ids back to keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import col
from graphloom.functions.ordering import owner_of_positions
from graphloom.operators.joins import is_broadcast, lookup_hot_keys, lookup_join
from graphloom.session import written
from graphloom.sources.csr_store import StoredCsr


def expand_csr(
    spark: SparkSession,
    indptr: DataFrame,
    indices: DataFrame,
    n_nodes: int,
    n_entries: int,
) -> DataFrame:
    """(csr_source, pos, target, <properties>) for every stored entry."""
    return owner_of_positions(spark, indptr, indices, n_nodes, n_entries, owner="csr_source")


def decode_edges(
    dense: DataFrame,
    src_mapping: DataFrame,
    src_rows: int,
    dst_mapping: DataFrame,
    dst_rows: int,
    properties: list[str],
) -> DataFrame:
    """(source, target, <properties>) with original keys."""
    s = src_mapping.select(F.col("csr_index").alias("csr_source"), F.col("original_node_id").alias("source"))
    t = dst_mapping.select(F.col("csr_index").alias("target"), F.col("original_node_id").alias("__gl_tkey"))
    spark = dense.sparkSession
    if not is_broadcast(spark, src_rows) or not is_broadcast(spark, dst_rows):
        # a shuffled lookup reads its rows several times, which would expand them anew each time
        dense = written(dense)
    hot_sources, hot_targets = lookup_hot_keys(dense, "csr_source", src_rows), lookup_hot_keys(dense, "target", dst_rows)
    out = lookup_join(dense, "csr_source", s, src_rows, hot=hot_sources)
    out = lookup_join(out, "target", t, dst_rows, hot=hot_targets)
    return out.select("source", F.col("__gl_tkey").alias("target"), *[col(p) for p in properties])


def edge_properties_of(store: StoredCsr, etype: str) -> list[str]:
    return [c for c in store.indices[etype].columns if c not in ("pos", "target")]


def from_csr(spark: SparkSession, store: StoredCsr, edge_types: list[str] | None = None) -> dict[str, DataFrame]:
    """Decoded edges per edge type that the store can rebuild (all of them,
    or those in ``edge_types``)."""
    out = {}
    for e, (f, t) in store.endpoints.items():
        if edge_types is not None and e not in edge_types:
            continue
        dense = expand_csr(
            spark, store.indptr[e], store.indices[e],
            store.mapping_counts[f], store.indices_counts[e],
        )
        out[e] = decode_edges(
            dense,
            store.mappings[f].drop("pos"), store.mapping_counts[f],
            store.mappings[t].drop("pos"), store.mapping_counts[t],
            edge_properties_of(store, e),
        )
    return out


def verify_offsets(spark: SparkSession, store: StoredCsr) -> DataFrame:
    """Per stored node table: does row i hold the key mapped to csr_index i?

    status is ``no_mapping``, ``length_mismatch``, ``violated`` (with the
    five smallest differing positions) or ``holds``.
    """
    rows = []
    for t in sorted(store.nodes):
        nodes = store.nodes[t]
        n_rows = store.node_counts[t]
        table = store.node_tables[t]
        if t not in store.mappings:
            rows.append((f"{store.prefix}_{table}", "no_mapping", n_rows, None, []))
            continue
        m_rows = store.mapping_counts[t]
        if n_rows != m_rows:
            rows.append((f"{store.prefix}_{table}", "length_mismatch", n_rows, m_rows, []))
            continue
        key = nodes.columns[1]
        left = nodes.select(F.col("pos").alias("__gl_p"), col(key).alias("__gl_k"))
        right = store.mappings[t].select(
            F.col("csr_index").alias("__gl_p"), F.col("original_node_id").alias("__gl_m")
        )
        both = left.join(right, "__gl_p", "full_outer")
        bad = both.where(~F.col("__gl_k").eqNullSafe(F.col("__gl_m")))
        first = [int(r[0]) for r in bad.select("__gl_p").orderBy("__gl_p").limit(5).collect()]
        status = "violated" if first else "holds"
        rows.append((f"{store.prefix}_{table}", status, n_rows, m_rows, first))
    return spark.createDataFrame(
        rows,
        "node_table string, status string, node_rows long, mapping_rows long, "
        "first_violations array<long>",
    )


def check_invariants(spark: SparkSession, store: StoredCsr) -> DataFrame:
    """Structural checks per edge type and of the metadata totals.

    Per edge type: indptr_length, indptr_starts_zero, indptr_monotone,
    indptr_end, targets_in_range, targets_ascending.  For ``all``:
    metadata_nodes, metadata_edges.  ``violations`` counts offending rows (1
    for a failed whole-table check).
    """
    results = []
    for e in sorted(store.endpoints):
        f, t = store.endpoints[e]
        n_src = store.mapping_counts[f]
        n_dst = store.mapping_counts[t]
        ip = store.indptr[e]
        n_ip = store.indptr_counts[e]
        n_ix = store.indices_counts[e]
        stats = ip.agg(
            F.max(F.when(F.col("pos") == 0, F.col("ptr"))).alias("first"),
            F.max(F.when(F.col("pos") == n_ip - 1, F.col("ptr"))).alias("last"),
        ).collect()[0]
        prev = ip.select((F.col("pos") + 1).alias("pos"), F.col("ptr").alias("__gl_prev"))
        drops = ip.join(prev, "pos", "inner").where(F.col("ptr") < F.col("__gl_prev")).count()
        ix = store.indices[e]
        out_of_range = ix.where(
            F.col("target").isNull() | (F.col("target") < 0) | (F.col("target") >= n_dst)
        ).count()
        if drops == 0 and n_ip == n_src + 1 and stats["last"] == n_ix:
            owned = owner_of_positions(spark, ip, ix.select("pos", "target"), n_src, n_ix)
            nxt = owned.select(
                (F.col("pos") - 1).alias("pos"),
                F.col("csr_source").alias("__gl_ns"),
                F.col("target").alias("__gl_nt"),
            )
            descending = (
                owned.join(nxt, "pos", "inner")
                .where((F.col("csr_source") == F.col("__gl_ns")) & (F.col("__gl_nt") < F.col("target")))
                .count()
            )
        else:
            ordered = ix.select("pos", "target")
            nxt = ordered.select((F.col("pos") - 1).alias("pos"), F.col("target").alias("__gl_nt"))
            descending = ordered.join(nxt, "pos").where(F.col("__gl_nt") < F.col("target")).count()
        checks = [
            ("indptr_length", n_ip == n_src + 1, 0 if n_ip == n_src + 1 else 1),
            ("indptr_starts_zero", stats["first"] == 0, 0 if stats["first"] == 0 else 1),
            ("indptr_monotone", drops == 0, drops),
            ("indptr_end", stats["last"] == n_ix, 0 if stats["last"] == n_ix else 1),
            ("targets_in_range", out_of_range == 0, out_of_range),
            ("targets_ascending", descending == 0, descending),
        ]
        results += [(e, c, bool(h), int(v)) for c, h, v in checks]
    n_nodes = sum(store.node_counts.values())
    n_edges = sum(store.indices_counts.values())
    meta_n = store.metadata.get("n_nodes")
    meta_e = store.metadata.get("n_edges")
    results.append(("all", "metadata_nodes", meta_n == n_nodes, 0 if meta_n == n_nodes else 1))
    results.append(("all", "metadata_edges", meta_e == n_edges, 0 if meta_e == n_edges else 1))
    return spark.createDataFrame(results, "edge_type string, check string, holds boolean, violations long")
