"""Export jobs over the account graph: CSV pair, plain tables, edge-list
text, binary file, bulk-load bundle, all five at once, and the sample-graph
generator with optional relabelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.operators.csr import dense_ids, drop_self_loops, encode_edges
from graphloom.operators.generate import random_ids, relabel_edges, sample_graph
from graphloom.plans.follows import accounts, follows
from graphloom.session import new_run_dir
from graphloom.sinks import export as ex


def export_projection_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts in the exporters' node shape: id plus club ('' when null)."""
    nodes, _ = ex.export_projection(accounts(spark, folder), follows(spark, folder))
    return nodes


def canonical_order_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Follows endpoints (both set) ordered by raw source then target, with
    positions; a distributed ordinal, not a single-partition window."""
    from graphloom.functions.ordering import ordinal

    edges = follows(spark, folder).where(F.col("source").isNotNull() & F.col("target").isNotNull())
    ranked, _ = ordinal(edges.select("source", "target"), [F.col("source").asc(), F.col("target").asc()])
    return ranked.select("pos", "source", "target")


def _csv(spark: SparkSession, nodes: DataFrame, edges: DataFrame, folder: str, prefix: str) -> DataFrame:
    paths = ex.write_csv(nodes, edges, folder, prefix)
    frames = [ex.read_lines(spark, p, "\r\n").select(F.lit(k).alias("kind"), "line") for k, p in paths.items()]
    return frames[0].unionByName(frames[1])


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write accounts_nodes.csv and accounts_edges.csv; return their lines."""
    nodes, edges = ex.export_projection(accounts(spark, folder), follows(spark, folder))
    return _csv(spark, nodes, edges, new_run_dir(spark, "csv"), "accounts")


def replace_graph_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write (replacing) the plain ``nodes`` and ``edges`` tables; return
    their row counts read back."""
    nodes, edges = ex.export_projection(accounts(spark, folder), follows(spark, folder))
    out_dir = out_dir or new_run_dir(spark, "tables")
    paths = ex.write_tables(nodes, edges, out_dir)
    return spark.createDataFrame(
        [(k, spark.read.parquet(p).count()) for k, p in sorted(paths.items())], "table string, rows long"
    )


def write_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write follows.snap and return its lines with line numbers (header
    lines 1 and 2; edge lines follow in file order)."""
    nodes, edges = ex.export_projection(accounts(spark, folder), follows(spark, folder))
    path = new_run_dir(spark, "snap") + "/follows.snap"
    ex.write_edge_list(nodes.count(), edges, path)
    return numbered_lines(spark, path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a text file, numbered in file order: the reader's
    file offsets order the lines, and a distributed ordinal numbers them."""
    from graphloom.functions.ordering import ordinal

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("__gl_block"),
        F.monotonically_increasing_id().alias("__gl_i"),
    )
    ranked, _ = ordinal(raw, [F.col("__gl_block").asc(), F.col("__gl_i").asc()], name="__gl_n")
    return ranked.select((F.col("__gl_n") + 1).alias("line_no"), "line")


def _dense_follows(spark: SparkSession, folder: str):
    acc = accounts(spark, folder)
    ids = dense_ids(acc)
    edges = follows(spark, folder)
    entries = encode_edges(drop_self_loops(edges), ids, ids, [])
    nodes = ids.mapping.select(F.col("csr_index").alias("id"))
    return ids, nodes, entries.select(F.col("csr_source").alias("source"), F.col("csr_target").alias("target"))


def write_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Binary graph file of the valid follows by dense account id (raw ids
    exceed 32 bits); returns (offset, word) for every word written."""
    _, nodes, edges = _dense_follows(spark, folder)
    path = new_run_dir(spark, "binary") + "/follows.snap.bin"
    info = ex.write_binary(nodes, edges, path, directed=True)
    return ex.binary_words(spark, info["parts"])


def write_binary_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Binary graph file with node attributes (age, club, handle) and edge
    attributes (channel, weight) of the valid follows by dense id; returns
    the file's layout: (section, offset, bytes)."""
    ids, nodes, _ = _dense_follows(spark, folder)
    node_rows = ids.nodes.select(F.col("pos").alias("id"), "age", "club", "handle")
    edges = follows(spark, folder)
    entries = encode_edges(drop_self_loops(edges), ids, ids, ["weight", "channel"])
    edge_rows = entries.select(F.col("csr_source").alias("source"), F.col("csr_target").alias("target"),
                               "weight", "channel")
    path = new_run_dir(spark, "binary") + "/follows_attributed.snap.bin"
    info = ex.write_binary(node_rows, edge_rows, path, directed=True,
                           node_attributes=["age", "club", "handle"], edge_attributes=["channel", "weight"])
    return ex.binary_layout(spark, info["parts"])


def write_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load bundle of the account graph; (output, rows) per data file."""
    out_dir = new_run_dir(spark, "bulk")
    paths = ex.write_bulk_load(accounts(spark, folder), follows(spark, folder), out_dir)
    return spark.createDataFrame(
        [(k, spark.read.parquet(paths[k]).count()) for k in ("nodes", "edges", "rejected_edges")],
        "output string, rows long",
    )


def export_all(spark: SparkSession, nodes: DataFrame, edges: DataFrame, folder: str, prefix: str,
               binary_loops: bool = False) -> DataFrame:
    """Write one graph in all five formats under ``folder``/``prefix``.

    The inputs are pinned once with a reliable checkpoint, so all writers
    together read them once.  The bulk-load bundle gets the edges as they are,
    since it sets aside rejected rows unchanged.  The binary file holds dense
    ids; it leaves out loops unless ``binary_loops`` is set."""
    nodes = nodes.checkpoint(eager=True)
    all_edges = edges.checkpoint(eager=True)
    ids = dense_ids(nodes.select(nodes.columns[0]))
    entries = encode_edges(all_edges if binary_loops else drop_self_loops(all_edges), ids, ids, [])
    binary_nodes = ids.mapping.select(F.col("csr_index").alias("id"))
    binary_edges = entries.select(F.col("csr_source").alias("source"), F.col("csr_target").alias("target"))
    nodes, edges = ex.export_projection(nodes, all_edges)
    n_nodes = nodes.count()
    rows = []
    csv_paths = ex.write_csv(nodes, edges, folder, prefix)
    csv_edges = spark.read.option("lineSep", "\r\n").text(csv_paths["edges"]).count() - 1
    rows.append(("csv", n_nodes, csv_edges))
    tables = ex.write_tables(nodes, edges, f"{folder}/{prefix}_tables")
    rows.append(("tables", spark.read.parquet(tables["nodes"]).count(), spark.read.parquet(tables["edges"]).count()))
    m = ex.write_edge_list(n_nodes, edges, f"{folder}/{prefix}.snap")
    rows.append(("edge_list", n_nodes, m))
    info = ex.write_binary(binary_nodes, binary_edges, f"{folder}/{prefix}.snap.bin")
    import struct

    _, _, bn, be, _ = struct.unpack("<4sIIII", info["header"])
    rows.append(("binary", bn, be))
    bulk = ex.write_bulk_load(nodes, all_edges, f"{folder}/{prefix}_bulk")
    rows.append(("bulk_load", spark.read.parquet(bulk["nodes"]).count(), spark.read.parquet(bulk["edges"]).count()))
    return spark.createDataFrame(rows, "format string, node_rows long, edge_rows long")


def export_all_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The account graph in all five formats under prefix ``accounts``."""
    return export_all(spark, accounts(spark, folder).select("id", "club"), follows(spark, folder),
                      new_run_dir(spark, "export"), "accounts")


def generate_sample_graph(spark: SparkSession, folder: str, graph_type: str = "kronecker",
                          size: int | None = None, randomize: bool = True, seed: int = 42) -> DataFrame:
    """A named sample graph — complete, cycle, path or kronecker — with
    optional seeded relabelling into a space ten times its size, exported in
    all five formats.  Without ``size`` it matches the account count of
    ``folder``."""
    n = size if size is not None else accounts(spark, folder).count()
    nodes, edges = sample_graph(spark, graph_type, n, seed)
    label = f"{graph_type}_{n}"
    if randomize:
        ids = dense_ids(nodes)
        relabel = random_ids(ids, seed)
        edges = relabel_edges(edges, relabel, ids.count)
        nodes = relabel.select(F.col("new_id").alias("id"))
        label += "_random"
    return export_all(spark, nodes, edges, new_run_dir(spark, "sample"), label, binary_loops=True)


def randomize_ids(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded relabelling of accounts into [0, 10 N); writes the relabelled
    nodes and follows (properties kept) and returns (old_id, new_id)."""
    acc = accounts(spark, folder)
    ids = dense_ids(acc)
    relabel = random_ids(ids, seed).checkpoint(eager=True)
    out_dir = new_run_dir(spark, "relabel")
    nodes = acc.join(relabel.withColumnRenamed("old_id", acc.columns[0]), acc.columns[0]).drop(acc.columns[0])
    nodes = nodes.select(F.col("new_id").alias(acc.columns[0]), *[c for c in nodes.columns if c != "new_id"])
    nodes.write.parquet(f"{out_dir}/nodes_account.parquet")
    relabel_edges(follows(spark, folder), relabel, ids.count).write.parquet(f"{out_dir}/edges_follows.parquet")
    fs.record_made(spark, out_dir)
    return relabel
