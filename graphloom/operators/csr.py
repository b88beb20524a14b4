"""Property graph to CSR: the conversion operators and the end-to-end build.

Per node type the key order defines the dense id space ``0..N-1``; per edge
type the valid rows are encoded to dense ids, optionally limited and
mirrored, sorted into the column array, and counted into the row pointers.
All work is DataFrame work: the only driver-side data are counts and the
small offset tables of ``graphloom.functions.ordering``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.columns import col, comparable, is_integral, sort_keys, type_family
from graphloom.functions.ordering import NotUniqueError, ordinal, prefix_sum
from graphloom.model import CsrGraph, EdgeEncoding, NodeEncoding, PropertyGraph
from graphloom.operators.joins import lookup_hot_keys, lookup_join
from graphloom.session import broadcast_row_limit, written

log = logging.getLogger(__name__)

ENDPOINTS = ("source", "target")
RESERVED = {"pos", "target", "csr_source", "csr_target"}
SELF_LOOP_MODES = ("raw_id", "same_type", "keep")


class GraphInputError(ValueError):
    """The input graph cannot be converted without writing a corrupt CSR."""


# ---------------------------------------------------------------- nodes


def dense_ids(nodes: DataFrame, key: str | None = None) -> NodeEncoding:
    """Dense 0-based ids in ascending key order.

    Returns the node rows with ``pos`` (range-partitioned in key order), the
    mapping (csr_index, original_node_id) and N.  A null or repeated key
    raises :class:`GraphInputError`: it would give one key two ids.
    """
    key = key or nodes.columns[0]
    dt = nodes.schema[key].dataType
    if isinstance(dt, T.MapType):
        raise GraphInputError(f"node key {key} has unorderable type {dt.simpleString()}")
    if "pos" in nodes.columns:
        raise GraphInputError("a node property may not be called pos: rename it first")
    try:
        ordered, n = ordinal(nodes, sort_keys(nodes.schema, [key]), name="pos", unique=key)
    except NotUniqueError:
        bad = (
            nodes.groupBy(col(key))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(col(key).isNull() | (F.col("n") > 1))
            .limit(5)
            .collect()
        )
        shown = ", ".join(f"{r[0]!r} x{r[1]}" for r in bad)
        raise GraphInputError(f"node key {key} has null or repeated values: {shown}") from None
    mapping = ordered.select(
        F.col("pos").alias("csr_index"), col(key).alias("original_node_id")
    )
    return NodeEncoding(nodes=ordered, mapping=mapping, count=n, key=key)


# ---------------------------------------------------------------- edges


def edge_properties(edges: DataFrame) -> list[str]:
    """Every non-endpoint column, in input order."""
    props = [c for c in edges.columns if c not in ENDPOINTS]
    clash = RESERVED.intersection(props)
    if clash:
        raise GraphInputError(f"edge properties use reserved names: {sorted(clash)}")
    return props


def drop_self_loops(
    edges: DataFrame,
    mode: str = "raw_id",
    same_type: bool = True,
) -> DataFrame:
    """Drop rows with a null endpoint and, by ``mode``, self-loops.

    ``raw_id`` drops rows whose raw source equals the raw target whenever the
    two key types are comparable, even across node types; ``same_type`` only
    within one node type; ``keep`` keeps them.  Keys of different families
    (text against numbers) are never compared, so no cast can fail.
    """
    if mode not in SELF_LOOP_MODES:
        raise ValueError(f"self_loops must be one of {SELF_LOOP_MODES}")
    s_t = edges.schema["source"].dataType
    t_t = edges.schema["target"].dataType
    out = edges.where(F.col("source").isNotNull() & F.col("target").isNotNull())
    compare = comparable(s_t, t_t) and (mode == "raw_id" or (mode == "same_type" and same_type))
    if compare:
        out = out.where(F.col("source") != F.col("target"))
    return out


def _join_key(c, dt: T.DataType, other: T.DataType):
    if type_family(dt) != type_family(other):
        return c.cast("string")
    if is_integral(dt) and is_integral(other):
        unsigned = any(isinstance(t, T.DecimalType) and t.precision > 18 for t in (dt, other))
        return c.cast("decimal(38,0)" if unsigned else "long")
    return c


def encode_edges(
    edges: DataFrame,
    src: NodeEncoding,
    dst: NodeEncoding,
    properties: list[str],
) -> DataFrame:
    """Replace both endpoint keys by dense ids with two key lookups.

    Rows whose endpoint matches no key (dangling) or is null drop out, as an
    inner join does.  Result: (csr_source, csr_target, <properties>).
    """
    s_key_t = src.mapping.schema["original_node_id"].dataType
    d_key_t = dst.mapping.schema["original_node_id"].dataType
    s_t = edges.schema["source"].dataType
    t_t = edges.schema["target"].dataType
    e = edges.select(
        _join_key(F.col("source"), s_t, s_key_t).alias("__gl_sk"),
        _join_key(F.col("target"), t_t, d_key_t).alias("__gl_tk"),
        *[col(p) for p in properties],
    )
    s_map = src.mapping.select(
        _join_key(F.col("original_node_id"), s_key_t, s_t).alias("__gl_sk"),
        F.col("csr_index").alias("csr_source"),
    )
    d_map = dst.mapping.select(
        _join_key(F.col("original_node_id"), d_key_t, t_t).alias("__gl_tk"),
        F.col("csr_index").alias("csr_target"),
    )
    hot_sources, hot_targets = lookup_hot_keys(e, "__gl_sk", src.count), lookup_hot_keys(e, "__gl_tk", dst.count)
    joined = lookup_join(e, "__gl_sk", s_map, src.count, hot=hot_sources)
    joined = lookup_join(joined, "__gl_tk", d_map, dst.count, hot=hot_targets)
    return joined.select("csr_source", "csr_target", *[col(p) for p in properties])


def symmetrize(encoded: DataFrame, properties: list[str]) -> DataFrame:
    """Each entry and its reverse, properties copied; nothing deduplicated.

    One ``inline`` over a two-element array, so the input plan (with its
    joins) is evaluated once rather than twice as a union would.
    """
    fwd = F.struct(
        F.col("csr_source").alias("csr_source"),
        F.col("csr_target").alias("csr_target"),
        *[col(p).alias(p) for p in properties],
    )
    rev = F.struct(
        F.col("csr_target").alias("csr_source"),
        F.col("csr_source").alias("csr_target"),
        *[col(p).alias(p) for p in properties],
    )
    return encoded.select(F.inline(F.array(fwd, rev)))


def limit_edges(encoded: DataFrame, k: int, properties: list[str]) -> DataFrame:
    """The ``k`` smallest entries by (csr_source, csr_target, properties)."""
    order = sort_keys(encoded.schema, ["csr_source", "csr_target"] + properties)
    if k <= 0:
        return encoded.limit(0)
    ranked, _ = ordinal(encoded, order, name="__gl_rank")
    return ranked.where(F.col("__gl_rank") < k).drop("__gl_rank")


def out_degrees(entries: DataFrame, by: str = "csr_source") -> DataFrame:
    """Entries per dense node (partial aggregation first): (<by>, deg)."""
    return entries.groupBy(by).agg(F.count(F.lit(1)).alias("deg"))


def fill_degrees(spark: SparkSession, degrees: DataFrame, n: int, by: str = "csr_source") -> DataFrame:
    """Every node ``0..n-1`` with its degree, zero where it has none."""
    nodes = spark.range(0, n).select(F.col("id").alias("node"))
    deg = degrees.select(F.col(by).alias("node"), "deg")
    return nodes.join(deg, "node", "left").select(
        "node", F.coalesce(F.col("deg"), F.lit(0)).cast("long").alias("deg")
    )


def build_indptr(
    spark: SparkSession, entries: DataFrame, n: int, by: str = "csr_source"
) -> tuple[DataFrame, int]:
    """Row pointers (pos, ptr) for pos in 0..n from entries grouped by
    ``by``, and the number of entries.  The degrees (one row per node with
    entries) are pinned once, so the bucket totals and the running sum do
    not both repeat the scan and the joins behind ``entries``."""
    degrees = out_degrees(entries, by).checkpoint(eager=True)
    return prefix_sum(spark, degrees, by, "deg", n, name="ptr")


def indices_order(encoded: DataFrame, properties: list[str]) -> list:
    """Sort order of the column array: dense source, dense target, then the
    properties ascending with nulls last."""
    return sort_keys(encoded.schema, ["csr_source", "csr_target"] + properties)


def sorted_indices(encoded: DataFrame, properties: list[str]) -> DataFrame:
    """The column array as stored: (target, <properties>) in CSR order, as a
    range-partitioned sort that a write keeps in order."""
    return encoded.orderBy(*indices_order(encoded, properties)).select(
        F.col("csr_target").alias("target"), *[col(p) for p in properties]
    )


def build_indices(encoded: DataFrame, properties: list[str]) -> tuple[DataFrame, int]:
    """Sort entries by dense source, dense target, then properties (nulls
    last), and number them.  Returns (pos, csr_source, target, <properties>)
    range-partitioned by pos, and the entry count."""
    ranked, count = ordinal(encoded, indices_order(encoded, properties), name="pos")
    out = ranked.select(
        "pos",
        "csr_source",
        F.col("csr_target").alias("target"),
        *[col(p) for p in properties],
    )
    return out, count


# ---------------------------------------------------------------- whole graph


def check_directedness(graph: PropertyGraph, directed: bool) -> None:
    """Undirected storage of an edge type between two node types would mix
    their id spaces; refuse it before any work is done."""
    if directed:
        return
    for etype, (f, t) in graph.endpoints.items():
        if etype in graph.edges and f != t:
            raise GraphInputError(
                f"edge type {etype} joins {f} to {t}; an undirected CSR needs one "
                "node type at both ends, convert with directed=True"
            )


def edge_entries(
    graph: PropertyGraph,
    etype: str,
    encodings: dict[str, NodeEncoding],
    self_loops: str = "raw_id",
) -> tuple[DataFrame, list[str]]:
    """Valid rows of one edge type encoded to dense ids, before any limit or
    mirroring: (csr_source, csr_target, <properties>)."""
    f, t = graph.endpoints[etype]
    edges = graph.edges[etype]
    props = edge_properties(edges)
    kept = drop_self_loops(edges, self_loops, same_type=(f == t))
    return encode_edges(kept, encodings[f], encodings[t], props), props


def to_csr(
    graph: PropertyGraph,
    directed: bool = False,
    limit_rels: int | None = None,
    self_loops: str = "raw_id",
    strict: bool = False,
) -> CsrGraph:
    """Build every CSR table of ``graph``.

    ``limit_rels`` (test mode) keeps ``limit_rels // number of edge tables``
    entries per edge type after filtering and before mirroring; 0 or None
    means no limit.  ``strict`` raises when a row is dropped for a null or
    dangling endpoint instead of dropping it silently.
    """
    if not graph.edges:
        raise GraphInputError("the graph has no edge table")
    check_directedness(graph, directed)
    spark = next(iter(graph.edges.values())).sparkSession
    encodings = {nt: dense_ids(df) for nt, df in graph.nodes.items()}
    per_table = None
    if limit_rels:
        per_table = limit_rels // len(graph.edges)
    edges_out: dict[str, EdgeEncoding] = {}
    for etype in graph.edges:
        f, t = graph.endpoints[etype]
        encoded, props = edge_entries(graph, etype, encodings, self_loops)
        if strict:
            _check_strict(graph.edges[etype], encoded, etype, self_loops, f == t)
        if per_table is not None:
            encoded = limit_edges(encoded, per_table, props)
        if not directed:
            encoded = symmetrize(encoded, props)
        if encodings[f].count > broadcast_row_limit(spark) or encodings[t].count > broadcast_row_limit(spark):
            # Shuffle joins fed these entries: write them once, so that the row
            # pointers and the sorted column array do not repeat the joins.  A
            # table takes a fraction of the space of a checkpoint.
            encoded = written(encoded)
        indptr, count = build_indptr(spark, encoded, encodings[f].count)
        edges_out[etype] = EdgeEncoding(
            entries=encoded,
            indptr=indptr,
            count=count,
            from_type=f,
            to_type=t,
            properties=props,
        )
        log.info("edge type %s: %d entries", etype, count)
    return CsrGraph(
        nodes=encodings,
        edges=edges_out,
        directed=directed,
        node_tables=dict(graph.node_tables),
        edge_tables=dict(graph.edge_tables),
    )


def _check_strict(edges: DataFrame, encoded: DataFrame, etype: str, mode: str, same: bool) -> None:
    expected = drop_self_loops(edges, mode, same_type=same).count()
    got = encoded.count()
    nulls = edges.where(F.col("source").isNull() | F.col("target").isNull()).count()
    if got != expected or nulls:
        raise GraphInputError(
            f"edge type {etype}: {nulls} rows with a null endpoint and "
            f"{expected - got} rows with a dangling endpoint"
        )


def graph_metadata(csr: CsrGraph) -> DataFrame:
    """One row: n_nodes, n_edges (stored entries, both directions when
    undirected) and the directed flag."""
    spark = _session_of(csr)
    return spark.createDataFrame(
        [(csr.n_nodes, csr.n_edges, csr.directed)],
        "n_nodes long, n_edges long, directed boolean",
    )


def _session_of(csr: CsrGraph) -> SparkSession:
    for enc in csr.nodes.values():
        return enc.mapping.sparkSession
    for enc in csr.edges.values():
        return enc.entries.sparkSession
    raise ValueError("empty CSR graph")

