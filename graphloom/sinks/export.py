"""Exporting a graph to the formats graph tools load.

* CSV pair: node file (id plus attribute columns) and edge file, headers,
  CRLF line ends, fields quoted only when needed.
* Plain tables ``nodes`` and ``edges``: the single-type input of a
  conversion.
* Edge-list text: two ``#`` header lines, then ``source target`` per edge.
* Binary graph file: little-endian u32 words — ``SNAP``, version, node
  count, edge count, flags, sorted node ids, sorted edge pairs, then the
  optional attribute sections.  Executors encode ordered parts with Arrow
  and NumPy; the parts are joined into one file by the file system.
* Bulk-load bundle: node and relationship Parquet files keyed on a 64-bit
  ``id``, rejected edges kept aside, and a ``CREATE``/``COPY`` script.

Every writer publishes into a fresh folder and reads its output back with
Spark, so callers get DataFrames, not driver-side lists.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom import fs
from graphloom.functions.columns import col
from graphloom.operators.joins import lookup_hot_keys, lookup_join
from graphloom.sinks.swap import finish_swaps, new_staging, publish, refuse_foreign

U32_MAX = (1 << 32) - 1
MAGIC = b"SNAP"
VERSION = 1
FLAG_DIRECTED, FLAG_NODE_ATTRS, FLAG_EDGE_ATTRS = 1, 2, 4


# ---------------------------------------------------------------- projection


def export_projection(nodes: DataFrame, edges: DataFrame, attributes: list[str] | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Nodes as ``id`` plus the attribute columns some node carries (missing
    values become the empty string); edges as endpoints with both set."""
    key = nodes.columns[0]
    attributes = ["club"] if attributes is None else attributes
    present = [a for a in attributes if a in nodes.columns]
    if present:
        counts = nodes.agg(*[F.count(col(a)).alias(a) for a in present]).collect()[0]
        present = [a for a in present if counts[a] > 0]
    node_cols = [col(key).alias("id")] + [
        F.coalesce(col(a).cast("string"), F.lit("")).alias(a) for a in present
    ]
    out_nodes = nodes.select(*node_cols)
    out_edges = edges.where(F.col("source").isNotNull() & F.col("target").isNotNull()).select(
        "source", "target"
    )
    return out_nodes, out_edges


# ---------------------------------------------------------------- text files


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _csv_field(c):
    """CSV text of a value: quoted only when it holds a comma, quote, CR or
    LF, with inner quotes doubled; null as the empty field."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))).otherwise(s)


def csv_lines(df: DataFrame) -> DataFrame:
    """(line) per row of ``df`` in CSV form, header first."""
    header = ",".join(df.columns)
    body = df.select(F.concat_ws(",", *[_csv_field(col(c)) for c in df.columns]).alias("value"))
    return header, body


def write_csv(nodes: DataFrame, edges: DataFrame, folder: str, prefix: str) -> dict[str, str]:
    """``<prefix>_nodes.csv`` and ``<prefix>_edges.csv`` with headers and CRLF.

    The header is written by the first part; data parts follow in part
    order, so the files are concatenations of parallel writes.
    """
    spark = spark_of(nodes)
    out = {}
    for kind, df in (("nodes", nodes), ("edges", edges)):
        header, body = csv_lines(df)
        path = f"{folder}/{prefix}_{kind}.csv"
        _write_with_header(spark, body, [header], path, "\r\n")
        out[kind] = path
    return out


def _write_with_header(spark: SparkSession, body: DataFrame, header: list[str], path: str, sep: str) -> None:
    """Text file = header lines, then the body's lines written in parallel.
    The parts are joined in part order by the file system."""
    staging = path + ".parts"
    body.write.mode("errorifexists").option("lineSep", sep).text(staging)
    fs.record_made(spark, staging)
    head = f"{staging}/_header.txt"
    fs.write_bytes(spark, head, ("".join(h + sep for h in header)).encode("utf-8"))
    parts = sorted(n for n, size in fs.list_files(spark, staging) if n.startswith("part-") and size > 0)
    for p in parts:
        fs.record_made(spark, f"{staging}/{p}")
    fs.concat_files(spark, [head] + [f"{staging}/{p}" for p in parts], path)
    fs.remove_made(spark, staging)


def read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Lines of a text file, without their ends."""
    return spark.read.option("lineSep", line_sep).text(path).select(F.col("value").alias("line"))


def write_edge_list(nodes_count: int, edges: DataFrame, path: str) -> int:
    """Edge-list text: ``# <name> graph``, ``# Nodes: <N> Edges: <M>``, then
    ``source target`` lines (LF).  Returns M."""
    spark = spark_of(edges)
    name = path.rstrip("/").split("/")[-1].split(".")[0]
    m = edges.count()
    body = edges.select(F.concat_ws(" ", F.col("source").cast("string"), F.col("target").cast("string")).alias("value"))
    _write_with_header(spark, body, [f"# {name} graph", f"# Nodes: {nodes_count} Edges: {m}"], path, "\n")
    return m


# ---------------------------------------------------------------- binary graph


def _encode_value(dt: T.DataType) -> str:
    if isinstance(dt, (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "i32"
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "f32"
    return "str"


def _section_encoder(kinds: list[str], id_cols: int):
    """mapInArrow function: the rows (ids..., attrs...) of one sorted part to
    one (part, data) row.  Ids are u32; each attribute value is i32, f32, or
    u32 length + UTF-8, a missing value an i32 zero.  Fixed-width rows are
    packed with one NumPy structured array per batch."""

    def encode(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        chunks = []
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            ids = [np.asarray(rb.column(k).to_numpy(zero_copy_only=False), dtype=np.int64)
                   for k in range(id_cols)]
            for a in ids:
                if (a < 0).any() or (a > U32_MAX).any():
                    raise ValueError("binary export: id beyond 32 bits")
            if "str" not in kinds:
                fields = [(f"i{k}", "<u4") for k in range(id_cols)]
                fields += [(f"a{k}", "<i4" if kd == "i32" else "<f4") for k, kd in enumerate(kinds)]
                rec = np.zeros(n, dtype=fields)
                for k, a in enumerate(ids):
                    rec[f"i{k}"] = a
                for k, kd in enumerate(kinds):
                    arr = rb.column(id_cols + k)
                    if pa.types.is_boolean(arr.type):
                        arr = arr.cast(pa.int32())
                    vals = arr.fill_null(0).to_numpy(zero_copy_only=False)
                    if kd == "i32":
                        vals = np.asarray(vals, dtype=np.int64)
                        if (vals < -(1 << 31)).any() or (vals >= (1 << 31)).any():
                            raise ValueError("binary export: integer attribute beyond 32 bits")
                    rec[f"a{k}"] = vals
                chunks.append(rec.tobytes())
                continue
            vals = [rb.column(id_cols + k).to_pylist() for k in range(len(kinds))]
            buf = bytearray()
            for r in range(n):
                for a in ids:
                    buf += struct.pack("<I", int(a[r]))
                for kind, v in zip(kinds, vals):
                    x = v[r]
                    if x is None:
                        buf += struct.pack("<i", 0)
                    elif kind == "i32":
                        buf += struct.pack("<i", int(x))
                    elif kind == "f32":
                        buf += struct.pack("<f", float(x))
                    else:
                        b = str(x).encode("utf-8")
                        buf += struct.pack("<I", len(b)) + b
            chunks.append(bytes(buf))
        if chunks:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([b"".join(chunks)], pa.binary())],
                names=["part", "data"],
            )

    return encode


def _names_block(names: list[str]) -> bytes:
    out = struct.pack("<I", len(names))
    for nm in names:
        b = nm.encode("utf-8")
        out += struct.pack("<I", len(b)) + b
    return out


def binary_sections(
    nodes: DataFrame,
    edges: DataFrame,
    directed: bool = True,
    node_attributes: list[str] | None = None,
    edge_attributes: list[str] | None = None,
) -> tuple[bytes, list[tuple[str, bytes | DataFrame]]]:
    """The binary graph file as (header bytes, ordered sections).

    A section is either small literal bytes (an attribute-name block) or a
    frame of (part, data) rows: a global sort of nodes by id, or of edges by
    (source, target) and then their attributes, each part encoded by the
    task that holds it.  Sorting whole edge rows keeps edge attributes
    aligned with their edges.  Attribute names are sorted; only sections
    that are written get a header flag.
    """
    node_attributes = sorted(node_attributes or [])
    edge_attributes = sorted(edge_attributes or [])
    n_nodes = nodes.count()
    n_edges = edges.count()
    if n_nodes > U32_MAX or n_edges > U32_MAX:
        raise ValueError("binary export: more than 2^32 - 1 nodes or edges")
    flags = (FLAG_DIRECTED if directed else 0)
    flags |= FLAG_NODE_ATTRS if node_attributes else 0
    flags |= FLAG_EDGE_ATTRS if edge_attributes else 0
    header = MAGIC + struct.pack("<IIII", VERSION, n_nodes, n_edges, flags)

    def section(df: DataFrame, order: list, ids: list[str], attrs: list[str]) -> DataFrame:
        kinds = [_encode_value(df.schema[a].dataType) for a in attrs]
        ordered = df.orderBy(*order).select(*[col(c) for c in ids + attrs])
        return ordered.mapInArrow(_section_encoder(kinds, len(ids)), "part long, data binary")

    node_order = [F.col("id").asc_nulls_last()]
    edge_order = [F.col("source").asc_nulls_last(), F.col("target").asc_nulls_last()] + [
        col(a).asc_nulls_last() for a in edge_attributes
    ]
    sections: list = [("nodes", section(nodes, node_order, ["id"], []))]
    if node_attributes:
        sections.append(("node_attribute_names", _names_block(node_attributes)))
        sections.append(("node_attributes", section(nodes, node_order, [], node_attributes)))
    sections.append(("edges", section(edges, edge_order, ["source", "target"], [])))
    if edge_attributes:
        sections.append(("edge_attribute_names", _names_block(edge_attributes)))
        sections.append(("edge_attributes", section(edges, edge_order, [], edge_attributes)))
    return header, sections


def _plain_files(parts: DataFrame, folder: str) -> list[str]:
    """Write the bytes of each of ``parts`` (part, data) to a file of its own,
    followed by a line feed; the files in part order."""
    spark = spark_of(parts)
    # a cast to string keeps all bytes as they are, and text files take them unchanged
    parts.select("part", F.col("data").cast("string").alias("value")).write.partitionBy("part").option(
        "lineSep", "\n").option("compression", "none").text(folder)
    fs.record_made(spark, folder)
    numbers = sorted(int(n.split("=")[1]) for n in fs.list_names(spark, folder) if n.startswith("part="))
    return [f"{folder}/part={k}/{name}" for k in numbers
            for name, _ in fs.list_files(spark, f"{folder}/part={k}") if name.startswith("part-")]


def write_binary(
    nodes: DataFrame,
    edges: DataFrame,
    path: str,
    directed: bool = True,
    node_attributes: list[str] | None = None,
    edge_attributes: list[str] | None = None,
) -> dict:
    """Write the binary graph file at ``path`` and its encoded parts beside
    it (``<path>.parts``, one Parquet table of (part, data) per section).

    Encoding runs on the executors, which also write every part as a plain
    file.  The file system client then joins these in section and part order,
    which the format (one file) makes sequential; no part is collected.
    """
    spark = spark_of(nodes)
    header, sections = binary_sections(nodes, edges, directed, node_attributes, edge_attributes)
    parts_root = path + ".parts"
    fs.mkdirs(spark, parts_root)
    fs.record_made(spark, parts_root)
    pieces: list[tuple[str, str]] = [("bytes", "00-header")]
    fs.write_bytes(spark, f"{parts_root}/00-header.bin", header)
    for i, (tag, sec) in enumerate(sections, start=1):
        name = f"{i:02d}-{tag}"
        if isinstance(sec, bytes):
            fs.write_bytes(spark, f"{parts_root}/{name}.bin", sec)
            pieces.append(("bytes", name))
        else:
            sec.write.mode("errorifexists").parquet(f"{parts_root}/{name}.parquet")
            pieces.append(("parts", name))
    out = fs.open_for_write(spark, path)
    try:
        for kind, name in pieces:
            if kind == "bytes":
                out.write(bytearray(fs.read_bytes(spark, f"{parts_root}/{name}.bin")))
                continue
            staging = f"{path}.{name}"
            for part in _plain_files(spark.read.parquet(f"{parts_root}/{name}.parquet"), staging):
                fs.copy_into(spark, part, out, without_last=1)
            fs.remove_made(spark, staging)
    finally:
        out.close()
    fs.record_made(spark, path)
    return {"path": path, "parts": parts_root, "header": header, "bytes": fs.file_size(spark, path)}


def binary_layout(spark: SparkSession, parts_root: str) -> DataFrame:
    """(section, offset, bytes) of every section of a written binary graph
    file, from the sizes of its encoded parts."""
    names = sorted(n for n in fs.list_names(spark, parts_root) if n.endswith(".bin") or n.endswith(".parquet"))
    rows, start = [], 0
    for n in names:
        if n.endswith(".bin"):
            size = len(fs.read_bytes(spark, f"{parts_root}/{n}"))
        else:
            size = spark.read.parquet(f"{parts_root}/{n}").agg(F.sum(F.length("data"))).collect()[0][0] or 0
        rows.append((n.split(".")[0][3:] or "header", start, int(size)))
        start += int(size)
    return spark.createDataFrame(rows, "section string, offset long, bytes long")


def binary_words(spark: SparkSession, parts_root: str) -> DataFrame:
    """(offset, word) for every u32 word of a written binary graph file,
    decoded in parallel from its encoded parts; offsets come from a small
    table of part sizes."""
    names = fs.list_names(spark, parts_root)
    pieces = sorted(n for n in names if n.endswith(".bin") or n.endswith(".parquet"))
    frames = []
    for i, n in enumerate(pieces):
        if n.endswith(".bin"):
            data = fs.read_bytes(spark, f"{parts_root}/{n}")
            frames.append(spark.createDataFrame([(i, 0, bytearray(data))], "piece int, part long, data binary"))
        else:
            frames.append(spark.read.parquet(f"{parts_root}/{n}").select(F.lit(i).alias("piece"), "part", "data"))
    allp = frames[0]
    for f in frames[1:]:
        allp = allp.unionByName(f)
    sizes = allp.select("piece", "part", F.length("data").alias("n")).collect()
    sizes = sorted((r["piece"], r["part"], r["n"]) for r in sizes)
    offs, run = [], 0
    for piece, part, n in sizes:
        offs.append((piece, part, run))
        run += n
    table = spark.createDataFrame(offs, "piece int, part long, start long")
    located = allp.join(F.broadcast(table), ["piece", "part"])

    def words(batches):
        for rb in batches:
            starts = rb.column("start").to_pylist()
            datas = rb.column("data").to_pylist()
            for s0, d in zip(starts, datas):
                w = np.frombuffer(d, dtype="<u4").astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s0 + 4 * np.arange(len(w), dtype=np.int64)), pa.array(w)],
                    names=["offset", "word"],
                )

    return located.select("start", "data").mapInArrow(words, "offset long, word long")


# ---------------------------------------------------------------- bulk load


def write_bulk_load(nodes: DataFrame, edges: DataFrame, folder: str, node_table: str = "nodes",
                    rel_table: str = "edges", attributes: list[str] | None = None) -> dict[str, str]:
    """Bundle for a graph database's bulk load.

    Node file: ``id`` as INT64 plus attributes; relationship file: endpoints
    of rows whose both ends are node ids; rejected edges (null or unknown
    endpoint) unchanged in their own file; ``load.cypher`` with the
    ``CREATE`` and ``COPY`` statements.
    """
    spark = spark_of(nodes)
    proj_nodes, _ = export_projection(nodes, edges, attributes)
    proj_nodes = proj_nodes.withColumn("id", F.col("id").cast("long"))
    n_nodes = proj_nodes.count()
    keys = proj_nodes.select(F.col("id").alias("__gl_sk")).withColumn("__gl_s_ok", F.lit(True))
    tkeys = proj_nodes.select(F.col("id").alias("__gl_tk")).withColumn("__gl_t_ok", F.lit(True))
    marked = edges.withColumn("__gl_sk", F.col("source").cast("long")).withColumn(
        "__gl_tk", F.col("target").cast("long")
    )
    hot_sources, hot_targets = (lookup_hot_keys(marked, end, n_nodes) for end in ("__gl_sk", "__gl_tk"))
    marked = lookup_join(marked, "__gl_sk", keys, n_nodes, how="left", hot=hot_sources)
    marked = lookup_join(marked, "__gl_tk", tkeys, n_nodes, how="left", hot=hot_targets)
    ok = F.col("__gl_s_ok").isNotNull() & F.col("__gl_t_ok").isNotNull()
    rels = marked.where(ok).select(F.col("source").cast("long").alias("from"),
                                   F.col("target").cast("long").alias("to"))
    rejected = marked.where(~ok | F.col("__gl_s_ok").isNull() | F.col("__gl_t_ok").isNull()).select(
        *[col(c) for c in edges.columns]
    )
    paths = {
        "nodes": f"{folder}/{node_table}.parquet",
        "edges": f"{folder}/{rel_table}.parquet",
        "rejected_edges": f"{folder}/{rel_table}_rejected.parquet",
    }
    proj_nodes.write.mode("errorifexists").parquet(paths["nodes"])
    rels.write.mode("errorifexists").parquet(paths["edges"])
    rejected.write.mode("errorifexists").parquet(paths["rejected_edges"])
    for p in paths.values():
        fs.record_made(spark, p)
    attr_cols = [c for c in proj_nodes.columns if c != "id"]
    cols = ", ".join(["id INT64"] + [f"{c} STRING" for c in attr_cols])
    script = (
        f"CREATE NODE TABLE {node_table}({cols}, PRIMARY KEY(id));\n"
        f"CREATE REL TABLE {rel_table}(FROM {node_table} TO {node_table});\n"
        f"COPY {node_table} FROM '{paths['nodes']}';\n"
        f"COPY {rel_table} FROM '{paths['edges']}';\n"
    )
    paths["script"] = f"{folder}/load.cypher"
    fs.write_bytes(spark, paths["script"], script.encode("utf-8"))
    return paths


# ---------------------------------------------------------------- plain tables


def write_tables(nodes: DataFrame, edges: DataFrame, folder: str) -> dict[str, str]:
    """Replace the tables ``nodes`` and ``edges`` under ``folder``.

    Both are staged and swapped in together.  Existing tables of these names
    are replaced if the library wrote them (see :mod:`graphloom.sinks.swap`)."""
    spark = spark_of(nodes)
    names = {name: f"{name}.parquet" for name in ("nodes", "edges")}
    finish_swaps(spark, folder)
    refuse_foreign(spark, folder, list(names.values()))
    staging = new_staging(spark, folder)
    for name, df in (("nodes", nodes), ("edges", edges)):
        df.write.parquet(f"{staging}/{names[name]}")
    publish(spark, folder, staging)
    return {name: f"{folder}/{file}" for name, file in names.items()}
