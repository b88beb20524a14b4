"""Discovering a property graph among the tables of a folder or catalog.

Names beginning with ``nodes`` are node tables and names beginning with
``edges`` are edge tables; everything else is ignored.  The type name is the
table name less a leading ``nodes_`` / ``edges_``, or the bare name when it
is exactly ``nodes`` or ``edges``.  A node table's key is its first column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.model import PropertyGraph
from graphloom.sources.schema_catalog import (
    declarations,
    endpoint_map,
    resolve_edge_types,
)


class NoEdgeTableError(ValueError):
    """The tables hold no edge table, so there is nothing to convert."""


def table_kind(name: str) -> str | None:
    if name.startswith("nodes"):
        return "node"
    if name.startswith("edges"):
        return "edge"
    return None


def type_name(name: str) -> str:
    for prefix in ("nodes_", "edges_"):
        if name.startswith(prefix):
            return name[len(prefix):]
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def folder_tables(spark: SparkSession, folder: str, keep=None) -> dict[str, DataFrame]:
    """Every ``<name>.parquet`` table directly inside ``folder`` whose name
    passes ``keep`` (all by default); only those are opened."""
    out = {}
    for entry in fs.list_names(spark, folder):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            if keep is None or keep(name):
                out[name] = read_table(spark, folder, name)
    return out


def catalog_tables(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """Every table of a Spark catalog database (the current one by default)."""
    return {t.name: spark.table(t.name if database is None else f"{database}.{t.name}")
            for t in spark.catalog.listTables(database)}


def discover(tables: dict[str, DataFrame], node_table: str | None = None,
             edge_table: str | None = None) -> tuple[dict[str, str], dict[str, str]]:
    """Node and edge tables among ``tables`` as {type name: table name}.

    ``node_table`` / ``edge_table`` restrict the choice to one of each.
    Raises :class:`NoEdgeTableError` when no edge table remains.
    """
    nodes = {type_name(n): n for n in sorted(tables) if table_kind(n) == "node"}
    edges = {type_name(n): n for n in sorted(tables) if table_kind(n) == "edge"}
    if node_table is not None:
        nodes = {type_name(node_table): node_table}
    if edge_table is not None:
        edges = {type_name(edge_table): edge_table}
    if not edges:
        raise NoEdgeTableError("no table whose name begins with 'edges'")
    return nodes, edges


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per discovered table: table_name, kind, type_name, key_column
    (null for edge tables) and rows.  Row counts are one aggregate per table,
    answered from Parquet footers where the source allows it."""
    nodes, edges = discover(tables)
    frames = []
    for kind, found in (("node", nodes), ("edge", edges)):
        for tname, table in found.items():
            df = tables[table]
            key = df.columns[0] if kind == "node" else None
            frames.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(table).alias("table_name"),
                    F.lit(kind).alias("kind"),
                    F.lit(tname).alias("type_name"),
                    F.lit(key).cast("string").alias("key_column"),
                    "rows",
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_graph(
    tables: dict[str, DataFrame],
    schema: DataFrame | None = None,
    endpoints: dict[str, tuple[str, str]] | None = None,
    node_table: str | None = None,
    edge_table: str | None = None,
) -> PropertyGraph:
    """A :class:`PropertyGraph` from discovered tables.

    Endpoint types come from ``endpoints`` when given, else from the
    relationship declarations of ``schema`` (a one-file (path, content)
    frame), else every edge type falls back to the only node type.
    """
    nodes, edges = discover(tables, node_table, edge_table)
    declared: dict[str, tuple[str, str]] = {}
    if schema is not None:
        declared = endpoint_map(declarations(schema))
    if endpoints:
        declared.update({k.lower(): v for k, v in endpoints.items()})
    resolved = resolve_edge_types(list(edges), list(nodes), declared)
    return PropertyGraph(
        nodes={t: tables[n] for t, n in nodes.items()},
        edges={t: tables[n] for t, n in edges.items()},
        endpoints={e: (f, t) for e, f, t, _ in resolved},
        node_tables=dict(nodes),
        edge_tables=dict(edges),
    )
