"""Reading a stored CSR back, with physical row positions recovered.

Spark does not scan the parts of a table in name order, and DataFrames have
no row order, so a stored row's position is rebuilt from where it sits: the
part number in its file name and ``_metadata.row_index`` inside the file,
plus the row counts of all earlier parts.  Part counts form a table of one
row per file, which is broadcast back; nothing else reaches the driver.
"""

from __future__ import annotations

import logging
import re
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.functions.ordering import MAX_SMALL_TABLE_ROWS
from graphloom.sources.schema_catalog import declarations, endpoint_map
from graphloom.sinks.csr_writer import SIDECAR, split_statements

log = logging.getLogger(__name__)

_PART = re.compile(r"^part-(\d+)(?:-.*?-c(\d+))?")


def _part_order(name: str) -> tuple:
    m = _PART.match(name)
    if m:
        return (0, int(m.group(1)), int(m.group(2) or 0), name)
    return (1, 0, 0, name)


def read_with_positions(spark: SparkSession, path: str, name: str = "pos") -> tuple[DataFrame, int]:
    """The table at ``path`` (one file or a folder of numbered parts) with a
    0-based ``name`` column: the row's position counting through the parts
    in ascending part number.  Returns the frame and the row count."""
    raw = spark.read.parquet(path)
    tagged = raw.select(
        "*",
        F.col("_metadata.file_name").alias("__gl_file"),
        F.col("_metadata.row_index").alias("__gl_row"),
    )
    counts = tagged.groupBy("__gl_file").agg(F.count(F.lit(1)).alias("__gl_n")).collect()
    if len(counts) > MAX_SMALL_TABLE_ROWS:
        raise ValueError(f"{path} has too many parts ({len(counts)})")
    ordered = sorted(((r["__gl_file"], int(r["__gl_n"])) for r in counts),
                     key=lambda x: _part_order(x[0]))
    offsets, total = [], 0
    for fname, n in ordered:
        offsets.append((fname, total))
        total += n
    if not offsets:
        return raw.select(F.lit(None).cast("long").alias(name), "*").limit(0), 0
    table = spark.createDataFrame(offsets, "__gl_file string, __gl_off long")
    out = tagged.join(F.broadcast(table), "__gl_file", "inner")
    out = out.select(
        (F.col("__gl_off") + F.col("__gl_row")).alias(name),
        *[F.col(f"`{c}`") for c in raw.columns],
    )
    return out, total


@dataclass
class StoredCsr:
    """Tables of one stored CSR, each with its position column ``pos``."""

    folder: str
    prefix: str
    metadata: dict
    nodes: dict[str, DataFrame] = field(default_factory=dict)
    node_counts: dict[str, int] = field(default_factory=dict)
    node_tables: dict[str, str] = field(default_factory=dict)
    mappings: dict[str, DataFrame] = field(default_factory=dict)
    mapping_counts: dict[str, int] = field(default_factory=dict)
    indptr: dict[str, DataFrame] = field(default_factory=dict)
    indptr_counts: dict[str, int] = field(default_factory=dict)
    indices: dict[str, DataFrame] = field(default_factory=dict)
    indices_counts: dict[str, int] = field(default_factory=dict)
    endpoints: dict[str, tuple[str, str]] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)


def infer_prefix(spark: SparkSession, folder: str) -> str:
    metas = [n for n in fs.list_names(spark, folder) if n.endswith("_metadata.parquet")]
    if len(metas) != 1:
        raise ValueError(f"cannot infer the prefix in {folder}: metadata tables {metas}")
    return metas[0][: -len("_metadata.parquet")]


def read_csr(
    spark: SparkSession,
    folder: str,
    prefix: str | None = None,
    endpoints: dict[str, tuple[str, str]] | None = None,
    edge_types: list[str] | None = None,
    node_rows: bool = True,
) -> StoredCsr:
    """Locate the tables of prefix ``prefix`` in ``folder`` and open them.

    Endpoint types come from ``endpoints`` or the folder's ``schema.cypher``.
    Edge types whose indices, row pointers, endpoint types or mappings are
    missing are skipped with a warning and listed in ``skipped``.
    ``edge_types`` limits the edge tables opened; ``node_rows=False`` leaves
    the node tables closed and opens only the mappings those edge types
    need.  Opening a
    table costs one small job (its part row counts).
    """
    folder = folder.rstrip("/")
    prefix = prefix or infer_prefix(spark, folder)
    names = [n[: -len(".parquet")] for n in fs.list_names(spark, folder) if n.endswith(".parquet")]
    mine = [n for n in names if n.startswith(prefix + "_")]
    meta_name = f"{prefix}_metadata"
    metadata = {}
    if meta_name in mine:
        row = spark.read.parquet(f"{folder}/{meta_name}.parquet").collect()
        if row:
            metadata = {k: row[0][k] for k in row[0].asDict()}
    store = StoredCsr(folder=folder, prefix=prefix, metadata=metadata)
    rest = {n[len(prefix) + 1:]: n for n in mine}
    declared: dict[str, tuple[str, str]] = {}
    sidecar = f"{folder}/{SIDECAR}"
    if fs.exists(spark, sidecar):
        text = fs.read_text(spark, sidecar)
        own = "\n".join(split_statements(text, prefix)[0]) or text
        declared = endpoint_map(declarations(spark.createDataFrame([(sidecar, own)], "path string, content string")))
    if endpoints:
        declared.update({k.lower(): (v[0].lower(), v[1].lower()) for k, v in endpoints.items()})
    wanted_nodes = None
    if edge_types is not None:
        wanted_nodes = {t for e in edge_types for t in declared.get(e.lower(), ())}
    for short, full in sorted(rest.items()):
        path = f"{folder}/{full}.parquet"
        kind, _, name = short.partition("_")
        if edge_types is not None and kind in ("indptr", "indices") and name not in edge_types:
            continue
        if wanted_nodes is not None and not node_rows and kind == "mapping" and name.lower() not in wanted_nodes:
            continue
        if short.startswith("nodes") and not node_rows:
            continue
        if short.startswith("nodes"):
            t = short[len("nodes_"):] if short.startswith("nodes_") else short
            store.nodes[t], store.node_counts[t] = read_with_positions(spark, path)
            store.node_tables[t] = short
        elif short.startswith("mapping_"):
            t = short[len("mapping_"):]
            store.mappings[t], store.mapping_counts[t] = read_with_positions(spark, path)
        elif short.startswith("indptr_"):
            e = short[len("indptr_"):]
            store.indptr[e], store.indptr_counts[e] = read_with_positions(spark, path)
        elif short.startswith("indices_"):
            e = short[len("indices_"):]
            store.indices[e], store.indices_counts[e] = read_with_positions(spark, path)
    stored = {t.lower(): t for t in store.mappings}
    for e in sorted(set(store.indices) | set(store.indptr)):
        reason = None
        ends = declared.get(e.lower())
        if ends is not None:  # declarations are in lower case, stored names need not be
            ends = tuple(stored.get(t, t) for t in ends)
        if e not in store.indices:
            reason = "no indices table"
        elif e not in store.indptr:
            reason = "no indptr table"
        elif ends is None:
            reason = "no endpoint types"
        elif ends[0] not in store.mappings or ends[1] not in store.mappings:
            reason = f"no mapping for {ends[0]} or {ends[1]}"
        if reason:
            warnings.warn(f"skipping edge type {e}: {reason}", stacklevel=2)
            log.warning("skipping edge type %s: %s", e, reason)
            store.skipped[e] = reason
            store.indices.pop(e, None)
            store.indptr.pop(e, None)
            continue
        store.endpoints[e] = ends
    return store
