"""Conversion jobs over a folder of graph tables (the ``social`` graph).

Each job takes the session and the folder holding ``nodes_*``/``edges_*``
tables and the ``schema_files`` catalogue, and returns a DataFrame.  Jobs
that store a CSR write it into a fresh run folder under the session's output
root (see :mod:`graphloom.session`) unless given ``out_dir``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import col, cypher_type, spark_type_name
from graphloom.model import CsrGraph, PropertyGraph
from graphloom.operators.csr import dense_ids, edge_entries, graph_metadata, to_csr
from graphloom.operators.decode import check_invariants, expand_csr, from_csr, verify_offsets
from graphloom.operators.erase import erase_nodes, stored_degrees
from graphloom.operators.quality import edge_checks, hub_skew, node_checks, valid_edges
from graphloom.session import new_run_dir
from graphloom.sinks.csr_writer import SIDECAR, existing_tables, write_csr
from graphloom.sources.csr_store import StoredCsr, read_csr
from graphloom.sources.schema_catalog import (
    declarations,
    endpoint_map,
    relationship_catalog,
    resolve_edge_types,
)
from graphloom.sources.tables import (
    discover,
    folder_tables,
    load_graph,
    read_table,
    table_inventory,
    table_kind,
)

SOCIAL_SCHEMA = "graphs/social/schema.cypher"
SOCIAL_PREFIX = "social"
SOCIAL_DIR = "social_csr"


def schema_file(spark: SparkSession, folder: str, path: str = SOCIAL_SCHEMA) -> DataFrame:
    """The (path, content) row of one schema file of the catalogue."""
    return read_table(spark, folder, "schema_files").where(F.col("path") == path)


def graph_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The node and edge tables among the tables of ``folder``."""
    return folder_tables(spark, folder, lambda n: table_kind(n) is not None)


def social_graph(spark: SparkSession, folder: str, schema_path: str = SOCIAL_SCHEMA) -> PropertyGraph:
    """The graph of ``folder`` with endpoint types from its schema file."""
    return load_graph(graph_tables(spark, folder), schema=schema_file(spark, folder, schema_path))


def part_of(graph: PropertyGraph, edge_types: list[str]) -> PropertyGraph:
    """``graph`` with only these edge types and the node types they join."""
    ends = {t for e in edge_types for t in graph.endpoints[e]}
    return replace(graph, nodes={t: df for t, df in graph.nodes.items() if t in ends},
                   edges={e: graph.edges[e] for e in edge_types})


def account_graph(spark: SparkSession, folder: str) -> PropertyGraph:
    """Accounts and follows only: one node type at both ends."""
    tables = {n: read_table(spark, folder, n) for n in ("nodes_account", "edges_follows")}
    return load_graph(tables, endpoints={"follows": ("account", "account")})


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table string, rows long")


def convert(
    spark: SparkSession,
    graph: PropertyGraph,
    directed: bool,
    prefix: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    run_name: str | None = None,
) -> tuple[str, CsrGraph, list[tuple[str, int]]]:
    """Build and store a CSR; returns (folder, graph, table counts)."""
    csr = to_csr(graph, directed=directed)
    if out_dir is None:
        out_dir = new_run_dir(spark, run_name or prefix) + "/" + f"{prefix}_csr"
    counts = write_csr(csr, out_dir, prefix, overwrite=overwrite)
    return out_dir, csr, counts


def social_graph_to_csr(spark: SparkSession, folder: str) -> DataFrame:
    """Directed CSR of the whole social graph under prefix ``social``; one
    row per written table with its row count."""
    _, _, counts = convert(spark, social_graph(spark, folder), True, SOCIAL_PREFIX)
    return counts_frame(spark, counts)


def follows_to_csr_undirected(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected CSR of accounts and follows under prefix ``social_u``."""
    _, _, counts = convert(spark, account_graph(spark, folder), False, "social_u")
    return counts_frame(spark, counts)


def stored_social(spark: SparkSession, folder: str, edge_types: list[str] | None = None,
                  node_rows: bool = True) -> StoredCsr:
    """Convert the social graph, or only the part that some edge types need,
    and open the stored result (optionally without the node tables)."""
    graph = social_graph(spark, folder)
    out_dir, _, _ = convert(spark, part_of(graph, edge_types) if edge_types else graph, True, SOCIAL_PREFIX)
    return read_csr(spark, out_dir, SOCIAL_PREFIX, edge_types=edge_types, node_rows=node_rows)


def stored_table_counts(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """One row per ``<prefix>_*`` Parquet table present in ``folder``, with
    the row count read from the stored files."""
    names = sorted(n[: -len(".parquet")] for n in existing_tables(spark, folder, prefix))
    return counts_frame(spark, [(n, spark.read.parquet(f"{folder}/{n}.parquet").count()) for n in names])


def rerun_social_conversion(spark: SparkSession, folder: str, out_dir: str, overwrite: bool) -> DataFrame:
    """Rerun the directed social conversion into ``out_dir``, which may hold
    the tables of an interrupted or older run.  Without ``overwrite`` it
    fails before writing; with it the folder ends up exactly as a clean run
    leaves it.  Returns the ``social_`` tables present afterwards."""
    convert(spark, social_graph(spark, folder), True, SOCIAL_PREFIX, out_dir=out_dir, overwrite=overwrite)
    return stored_table_counts(spark, out_dir, SOCIAL_PREFIX)


def erase_accounts_from_csr(spark: SparkSession, folder: str, min_age: int = 18) -> DataFrame:
    """Store the social CSR, then erase the accounts below ``min_age`` from it.

    One row per remaining account with its stored outgoing entries per edge
    type.  Accounts of unknown age stay."""
    out_dir, _, _ = convert(spark, social_graph(spark, folder), True, SOCIAL_PREFIX, run_name="erase")
    erase_nodes(spark, out_dir, SOCIAL_PREFIX, "account", F.col("age") < min_age)
    store = read_csr(spark, out_dir, SOCIAL_PREFIX, node_rows=False)
    return stored_degrees(store, "account").select(
        "csr_index", F.col("original_node_id").alias("id"), "follows", "lives_in", "attended")


def csr_to_follows_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Store the social CSR with all node tables but only the follows, read it
    back, check the offsets of every node type, and rebuild the edges with
    original account ids and properties."""
    graph = social_graph(spark, folder)
    graph = replace(graph, edges={"follows": graph.edges["follows"]})
    out_dir, _, _ = convert(spark, graph, True, SOCIAL_PREFIX)
    nodes = read_csr(spark, out_dir, SOCIAL_PREFIX, edge_types=[])
    report = verify_offsets(spark, nodes).where(F.col("status") != "holds").collect()
    if report:
        raise ValueError(f"node offsets do not hold: {[r.asDict() for r in report]}")
    store = read_csr(spark, out_dir, SOCIAL_PREFIX, edge_types=["follows"], node_rows=False)
    return from_csr(spark, store, ["follows"])["follows"]


def read_csr_indptr(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row pointers of every edge type with physical positions."""
    store = stored_social(spark, folder, node_rows=False)
    frames = [store.indptr[e].select(F.lit(e).alias("edge_type"), "pos", "ptr")
              for e in sorted(store.indptr)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def expand_csr_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored follows pointers and entries back to dense (source, target)."""
    store = stored_social(spark, folder, edge_types=["follows"], node_rows=False)
    dense = expand_csr(
        spark, store.indptr["follows"], store.indices["follows"].select("pos", "target"),
        store.mapping_counts["account"], store.indices_counts["follows"],
    )
    return dense.select("csr_source", "pos", "target")


def decode_lives_in(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lives_in entries with original account and city ids."""
    store = stored_social(spark, folder, edge_types=["lives_in"], node_rows=False)
    return from_csr(spark, store, ["lives_in"])["lives_in"]


def verify_stored_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Node-offset check of every stored node table of the social CSR."""
    return verify_offsets(spark, stored_social(spark, folder, edge_types=[]))


def check_csr_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Structural invariants of the stored social CSR."""
    return check_invariants(spark, stored_social(spark, folder))


def cypher_sidecar(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``schema.cypher`` as (line_no, statement)."""
    out_dir, _, _ = convert(spark, social_graph(spark, folder), True, SOCIAL_PREFIX)
    text = spark.read.text(f"{out_dir}/{SIDECAR}", wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("i", "statement"))
    return lines.where(F.col("statement") != "").select(
        (F.col("i") + 1).cast("long").alias("line_no"), "statement"
    )


def round_trip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Convert, decode, and compare decoded edges with the valid input rows
    per edge type as multisets over all columns."""
    graph = social_graph(spark, folder)
    out_dir, csr, _ = convert(spark, graph, True, SOCIAL_PREFIX)
    decoded = from_csr(spark, read_csr(spark, out_dir, SOCIAL_PREFIX))
    rows = []
    for etype in sorted(graph.edges):
        f, t = graph.endpoints[etype]
        edges = graph.edges[etype]
        valid = valid_edges(edges, graph.nodes[f], graph.nodes[t])
        counts = multiset_difference(valid, decoded[etype].select(*edges.columns))
        input_rows = edges.count()
        rows.append(
            counts.select(F.lit(etype).alias("edge_type"), F.lit(input_rows).cast("long").alias("input_rows"),
                          "valid_rows", "decoded_rows", "missing", "extra")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def multiset_difference(expected: DataFrame, got: DataFrame) -> DataFrame:
    """One row: valid_rows, decoded_rows, missing and extra of two frames
    with the same columns, compared as multisets (null equal to null, NaN
    equal to NaN, as Spark's grouping treats them).  A single aggregation
    over the tagged union; identical rows collapse map-side first."""
    cols = [col(c) for c in expected.columns]
    tagged = expected.select(*cols, F.lit(1).alias("__gl_a"), F.lit(0).alias("__gl_b")).unionByName(
        got.select(*cols, F.lit(0).alias("__gl_a"), F.lit(1).alias("__gl_b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__gl_a").alias("a"), F.sum("__gl_b").alias("b"))
    return per_row.agg(
        F.sum("a").cast("long").alias("valid_rows"),
        F.sum("b").cast("long").alias("decoded_rows"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("long").alias("missing"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).cast("long").alias("extra"),
    )


def graph_metadata_social(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the directed social CSR, computed by the build itself."""
    return graph_metadata(to_csr(social_graph(spark, folder), directed=True))


def table_counts_social(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the node, pointer and column tables of the directed
    social build: node counts, N(source) + 1 and the entry totals."""
    csr = to_csr(social_graph(spark, folder), directed=True)
    rows = [(f"{SOCIAL_PREFIX}_{csr.node_tables[t]}", enc.count) for t, enc in sorted(csr.nodes.items())]
    for e, enc in sorted(csr.edges.items()):
        rows.append((f"{SOCIAL_PREFIX}_indptr_{e}", csr.nodes[enc.from_type].count + 1))
        rows.append((f"{SOCIAL_PREFIX}_indices_{e}", enc.count))
    return counts_frame(spark, rows)


def load_graph_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Node and edge tables found in ``folder`` with type, key and rows."""
    return table_inventory(graph_tables(spark, folder))


def relationship_catalog_of(spark: SparkSession, folder: str) -> DataFrame:
    """Declared relationship types of every file of the schema catalogue."""
    return relationship_catalog(spark, read_table(spark, folder, "schema_files"))


def edge_type_resolution(spark: SparkSession, folder: str, schema_path: str = SOCIAL_SCHEMA) -> DataFrame:
    """From and to node types of each edge table, and how they were found."""
    tables = graph_tables(spark, folder)
    nodes, edges = discover(tables)
    declared = endpoint_map(declarations(schema_file(spark, folder, schema_path)))
    rows = resolve_edge_types(sorted(edges), sorted(nodes), declared)
    return spark.createDataFrame(rows, "edge_type string, from_type string, to_type string, resolved_by string")


def cypher_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Declared graph-database type of each node column and edge property."""
    rows = []
    for name, df in sorted(graph_tables(spark, folder).items()):
        fields = df.schema.fields
        if table_kind(name) == "edge":
            fields = [f for f in fields if f.name not in ("source", "target")]
        for i, f in enumerate(fields, start=1):
            rows.append((name, i, f.name, spark_type_name(f.dataType), cypher_type(f.dataType)))
    return spark.createDataFrame(
        rows, "table string, position long, column string, spark_type string, cypher_type string"
    )


def validate_graph_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts of every node and edge table of the graph."""
    graph = social_graph(spark, folder)
    frames = [node_checks(graph.node_tables[t], df) for t, df in sorted(graph.nodes.items())]
    for e, df in sorted(graph.edges.items()):
        f, t = graph.endpoints[e]
        frames.append(edge_checks(graph.edge_tables[e], df, graph.nodes[f], graph.nodes[t]))
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def hub_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Largest out- and in-degrees and the busiest target's share per edge type."""
    graph = social_graph(spark, folder)
    encodings = {t: dense_ids(df.select(col(df.columns[0]))) for t, df in graph.nodes.items()}
    frames = []
    for e in sorted(graph.edges):
        entries, _ = edge_entries(graph, e, encodings)
        frames.append(hub_skew(e, entries, encodings[graph.endpoints[e][1]].mapping))
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out
