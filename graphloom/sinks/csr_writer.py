"""Storing a CSR graph as ordered Parquet tables plus a ``schema.cypher``
sidecar that a graph database mounts to read the tables in place.

Layout under ``out_dir`` (``P`` is the prefix):

* ``P_<node table>``: the node rows in key order (row i has dense id i)
* ``P_mapping_<node type>``: csr_index, original_node_id
* ``P_indptr_<edge type>``: ptr, N(source type) + 1 rows
* ``P_indices_<edge type>``: target, then the edge properties
* ``P_metadata``: n_nodes, n_edges, directed
* ``schema.cypher``, with the statements of every graph in the folder

Row order is data, so every table is written from a frame that is
range-partitioned by position: part ``k`` holds the rows before part
``k + 1``, and readers recover positions from part number and row index.
Tables are written under a staging folder and renamed into place only when all
are complete, so no reader sees a half-written table under its final name.
"""

from __future__ import annotations

import logging
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.functions.columns import cypher_type
from graphloom.model import CsrGraph
from graphloom.operators.csr import graph_metadata, sorted_indices
from graphloom.sinks.swap import finish_swaps, new_staging, publish, refuse_foreign

log = logging.getLogger(__name__)

SIDECAR = "schema.cypher"


def table_names(csr: CsrGraph, prefix: str) -> list[str]:
    names = []
    for t in sorted(csr.nodes):
        names.append(f"{prefix}_{csr.node_tables.get(t, 'nodes_' + t)}")
        names.append(f"{prefix}_mapping_{t}")
    for e in sorted(csr.edges):
        names.append(f"{prefix}_indptr_{e}")
        names.append(f"{prefix}_indices_{e}")
    names.append(f"{prefix}_metadata")
    return names


def _frames(csr: CsrGraph, prefix: str) -> list[tuple[str, DataFrame, int]]:
    """(table name, frame in storage order, rows) in publishing order.

    Node, mapping and pointer frames carry ``pos`` and are range-partitioned
    by it; the column array is a range-partitioned sort without ``pos``.
    """
    out = []
    for t in sorted(csr.nodes):
        enc = csr.nodes[t]
        out.append((f"{prefix}_{csr.node_tables.get(t, 'nodes_' + t)}", enc.nodes, enc.count))
        mapping = enc.mapping.select(
            F.col("csr_index").alias("pos"), "csr_index", "original_node_id"
        )
        out.append((f"{prefix}_mapping_{t}", mapping, enc.count))
    for e in sorted(csr.edges):
        enc = csr.edges[e]
        n_src = csr.nodes[enc.from_type].count
        out.append((f"{prefix}_indptr_{e}", enc.indptr, n_src + 1))
        out.append((f"{prefix}_indices_{e}", sorted_indices(enc.entries, enc.properties), enc.count))
    return out


def write_ordered(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` in storage order.

    A frame with ``pos`` is already range-partitioned by it: each partition
    is sorted by ``pos`` and written without it.  A frame without ``pos`` is
    a global sort already.  ``single_file`` writes one file from one task
    (opt-in; coalescing keeps the partition order).
    """
    if single_file:
        df = df.coalesce(1)
    if "pos" in df.columns:
        df = df.sortWithinPartitions("pos").drop("pos")
    df.write.mode("errorifexists").parquet(path)


def sidecar_text(csr: CsrGraph, out_dir: str, prefix: str) -> str:
    """The ``schema.cypher`` statements: node tables, then relationship
    tables, each group by type name, ending with a newline."""
    storage = f"./{os.path.basename(out_dir.rstrip('/'))}/{prefix}"
    lines = []
    for t in sorted(csr.nodes):
        enc = csr.nodes[t]
        fields = [f for f in enc.nodes.schema.fields if f.name != "pos"]
        cols = ", ".join(f"{f.name} {cypher_type(f.dataType)}" for f in fields)
        lines.append(
            f"CREATE NODE TABLE {t}({cols}, PRIMARY KEY({enc.key})) WITH (storage = '{storage}');"
        )
    for e in sorted(csr.edges):
        enc = csr.edges[e]
        props = [f for f in enc.entries.schema.fields if f.name in enc.properties]
        extra = "".join(f", {f.name} {cypher_type(f.dataType)}" for f in props)
        lines.append(
            f"CREATE REL TABLE {e}(FROM {enc.from_type} TO {enc.to_type}{extra}) "
            f"WITH (storage = '{storage}');"
        )
    return "\n".join(lines) + "\n"


def split_statements(text: str, prefix: str) -> tuple[list[str], list[str]]:
    """Lines of a sidecar that declare the graph ``prefix``, and all others."""
    own = re.compile(r".*\(storage = '[^']*/" + re.escape(prefix) + r"'\);")
    lines = [line for line in text.splitlines() if line]
    return [x for x in lines if own.fullmatch(x)], [x for x in lines if not own.fullmatch(x)]


def existing_tables(spark: SparkSession, out_dir: str, prefix: str) -> list[str]:
    """Files of the CSR tables of ``prefix``; a longer prefix that starts the
    same (``social_u`` beside ``social``) is another graph."""
    table = re.compile(re.escape(prefix) + r"_(nodes(_.+)?|(mapping|indptr|indices)_.+|metadata)\.parquet")
    return [n for n in fs.list_names(spark, out_dir) if table.fullmatch(n)]


def write_csr(
    csr: CsrGraph,
    out_dir: str,
    prefix: str = "csr_graph",
    overwrite: bool = False,
    single_file: bool = False,
) -> list[tuple[str, int]]:
    """Publish every table of ``csr`` under ``out_dir`` and the sidecar.

    Without ``overwrite`` an output folder that already holds tables of the
    prefix is refused before anything is written.  With it, the graph of that
    prefix ends up with exactly the tables of this build, whichever run wrote
    the old ones, and forgets the batches merged into them.  Other graphs in
    the folder stay.  Tables that the library did not write are refused
    before anything is written (see :mod:`graphloom.sinks.swap`).
    Returns (table, rows) per table; the counts are those the build
    established (node counts, pointer lengths, entry totals).
    """
    spark = _session(csr)
    out_dir = out_dir.rstrip("/")
    if not overwrite and existing_tables(spark, out_dir, prefix):
        raise FileExistsError(
            f"{out_dir} already holds tables of prefix {prefix}; pass overwrite=True to replace them"
        )
    finish_swaps(spark, out_dir)
    stale = existing_tables(spark, out_dir, prefix)
    refuse_foreign(spark, out_dir, [*stale, SIDECAR])
    others = []
    if fs.exists(spark, f"{out_dir}/{SIDECAR}"):
        others = split_statements(fs.read_text(spark, f"{out_dir}/{SIDECAR}"), prefix)[1]
    staging = new_staging(spark, out_dir)
    counts = {}
    for name, df, rows in _frames(csr, prefix):
        write_ordered(df, f"{staging}/{name}.parquet", single_file=single_file)
        counts[name] = rows
    graph_metadata(csr).coalesce(1).write.parquet(f"{staging}/{prefix}_metadata.parquet")
    counts[f"{prefix}_metadata"] = 1
    text = "".join(f"{line}\n" for line in others) + sidecar_text(csr, out_dir, prefix)
    fs.write_bytes(spark, f"{staging}/{SIDECAR}", text.encode("utf-8"))
    pointers = f"{prefix}_indptr_"
    merged = [f"_commits/{prefix}_{n[len(pointers):-len('.parquet')]}" for n in stale if n.startswith(pointers)]
    publish(spark, out_dir, staging, retired=stale + merged)
    return sorted(counts.items())


def _session(csr: CsrGraph) -> SparkSession:
    for enc in csr.nodes.values():
        return enc.mapping.sparkSession
    for enc in csr.edges.values():
        return enc.entries.sparkSession
    raise ValueError("empty CSR graph")
