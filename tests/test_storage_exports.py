"""Stored layout, positions across parts, refusals, and export formats."""

from __future__ import annotations

import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.operators.csr import to_csr
from graphloom.operators.decode import check_invariants, from_csr, verify_offsets
from graphloom.operators.incremental import merge_edges
from graphloom.plans import exports, follows
from graphloom.sinks import export as ex
from graphloom.sinks.csr_writer import write_csr
from graphloom.sources.csr_store import StoredCsr, read_csr, read_with_positions
from graphloom.sources.tables import load_graph


def small_graph(spark, n=50):
    nodes = spark.createDataFrame([(i * 7 + 3,) for i in range(n)], "id long")
    edges = spark.createDataFrame([((i % n) * 7 + 3, ((i * 13) % n) * 7 + 3, float(i)) for i in range(4 * n)],
                                  "source long, target long, w double")
    return load_graph({"nodes": nodes, "edges": edges})


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_sharded_and_single_file(spark, out_dir, single_file):
    g = small_graph(spark)
    csr = to_csr(g, directed=True)
    write_csr(csr, out_dir, "g", single_file=single_file)
    store = read_csr(spark, out_dir, "g")
    assert {r.holds for r in check_invariants(spark, store).collect()} == {True}
    decoded = sorted(tuple(r) for r in from_csr(spark, store)["edges"].collect())
    valid = sorted(tuple(r) for r in g.edges["edges"].where("source != target").collect())
    assert decoded == valid


def test_positions_follow_part_numbers(spark, out_dir):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 3).alias("v"))
    df.orderBy("v").write.parquet(f"{out_dir}/t.parquet")
    got, n = read_with_positions(spark, f"{out_dir}/t.parquet")
    assert n == 1000
    assert all(r.v == 3 * r.pos for r in got.collect())


def test_refuses_existing_and_foreign_tables(spark, out_dir):
    csr = to_csr(small_graph(spark), directed=True)
    write_csr(csr, out_dir, "g")
    with pytest.raises(FileExistsError):
        write_csr(csr, out_dir, "g")
    write_csr(csr, out_dir, "g", overwrite=True)
    pq.write_table(pa.table({"ptr": [0]}), f"{out_dir}/g_indptr_old.parquet")
    with pytest.raises(PermissionError):
        write_csr(csr, out_dir, "g", overwrite=True)


def test_verify_offsets_reports_swaps_and_gaps(spark):
    nodes = spark.createDataFrame([(0, 10), (1, 30), (2, 20), (3, 40)], "pos long, id long")
    mapping = spark.createDataFrame([(i, i, k) for i, k in enumerate([10, 20, 30, 40])],
                                    "pos long, csr_index long, original_node_id long")
    store = StoredCsr(folder="", prefix="p", metadata={}, nodes={"a": nodes, "b": nodes.where("pos < 3")},
                      node_counts={"a": 4, "b": 3}, node_tables={"a": "nodes_a", "b": "nodes_b"},
                      mappings={"a": mapping, "b": mapping}, mapping_counts={"a": 4, "b": 4})
    rows = {r.node_table: (r.status, r.first_violations) for r in verify_offsets(spark, store).collect()}
    assert rows["p_nodes_a"] == ("violated", [1, 2])
    assert rows["p_nodes_b"][0] == "length_mismatch"


def u32(*values):
    return struct.pack(f"<{len(values)}I", *values)


def text(value):
    return u32(len(value.encode())) + value.encode()


def test_binary_file_of_plain_graph(spark, out_dir):
    """A star around node 900 with a doubled arc, ids far apart and out of order."""
    ids = [900, 17, 4_000_000_000, 256]
    pairs = [(900, 256), (17, 900), (900, 4_000_000_000), (900, 256), (900, 17)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    edges = spark.createDataFrame(pairs, "source long, target long").repartition(3)
    info = ex.write_binary(nodes, edges, f"{out_dir}/star.bin")
    data = open(info["path"].replace("file:", ""), "rb").read()
    header = ex.MAGIC + u32(ex.VERSION, len(ids), len(pairs), 1)
    assert data == header + u32(*sorted(ids)) + u32(*[v for p in sorted(pairs) for v in p])


def test_binary_file_keeps_attributes_with_their_rows(spark, out_dir):
    """Ports and ferries, made up for the test; attributes stand in order of
    their names and follow the sorted rows."""
    ports = [(31, "Årø", 0.25), (8, "", -3.5), (19, "Nørre Havn", 1024.0), (2, "Ü", 0.0)]
    ferries = [(31, 2, "night"), (2, 31, "day"), (19, 8, "día"), (8, 19, ""), (2, 8, "day")]
    nodes = spark.createDataFrame(ports, "id long, port string, depth double").repartition(3)
    edges = spark.createDataFrame(ferries, "source long, target long, sails string").repartition(2)
    info = ex.write_binary(nodes, edges, f"{out_dir}/ports.bin", node_attributes=["port", "depth"], edge_attributes=["sails"])
    data = open(info["path"].replace("file:", ""), "rb").read()
    rest = data[len(ex.MAGIC) + 16:]
    sections = [
        u32(*[p[0] for p in sorted(ports)]),
        u32(2) + text("depth") + text("port"),
        b"".join(struct.pack("<f", depth) + text(name) for _, name, depth in sorted(ports)),
        b"".join(u32(s, t) for s, t, _ in sorted(ferries)),
        u32(1) + text("sails"),
        b"".join(text(sails) for _, _, sails in sorted(ferries)),
    ]
    assert data[len(ex.MAGIC):len(ex.MAGIC) + 16] == u32(ex.VERSION, 4, 5, 7)
    assert rest == b"".join(sections)


def test_all_formats_set_rejected_rows_aside_unchanged(spark, out_dir):
    """Made-up edges: a good one, a loop, an unknown end and a missing one."""
    nodes = spark.createDataFrame([(5, "a"), (70, None)], "id long, club string")
    rows = [(5, 70, "app"), (70, 70, None), (5, 6, "web"), (None, 5, "app")]
    edges = spark.createDataFrame(rows, "source long, target long, channel string")
    counts = {r.format: (r.node_rows, r.edge_rows) for r in exports.export_all(spark, nodes, edges, out_dir, "t").collect()}
    assert counts == {"csv": (2, 3), "tables": (2, 3), "edge_list": (2, 3), "binary": (2, 1), "bulk_load": (2, 2)}
    rejected = spark.read.parquet(f"{out_dir}/t_bulk/edges_rejected.parquet")
    assert {tuple(r) for r in rejected.collect()} == set(rows[2:])


def test_quarantine_stands_beside_a_readable_csr(spark, odd):
    csr_dir = follows.stored_follows_csr(spark, odd, follows.follows(spark, odd))
    dropped = follows.quarantine_invalid_follows(spark, odd, csr_dir).count()
    assert "social_quarantine_follows.parquet" in fs.list_names(spark, csr_dir)
    kept = read_csr(spark, csr_dir, "social").indices["follows"].count()
    assert dropped > 0 and kept + dropped == follows.follows(spark, odd).count()


def test_csv_quoting_and_line_ends(spark, out_dir):
    # invented club names with a comma and a quote, for the quoting rule
    nodes = spark.createDataFrame([(1, 'a,b'), (2, 'say "hi"'), (3, None)], "id long, club string")
    edges = spark.createDataFrame([(1, 2)], "source long, target long")
    paths = ex.write_csv(nodes, edges, out_dir, "t")
    raw = open(paths["nodes"].replace("file:", ""), "rb").read()
    assert raw.startswith(b"id,club\r\n") and raw.endswith(b"\r\n")
    assert b'1,"a,b"\r\n' in raw and b'2,"say ""hi"""\r\n' in raw and b"3,\r\n" in raw


def test_edge_list_header(spark, out_dir):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 3)], "source long, target long")
    path = f"{out_dir}/tiny.snap"
    assert ex.write_edge_list(3, edges, path) == 3
    lines = open(path.replace("file:", "")).read().split("\n")
    assert lines[:2] == ["# tiny graph", "# Nodes: 3 Edges: 3"]
    assert sorted(lines[2:-1]) == ["1 2", "2 3", "3 3"] and lines[-1] == ""


def test_overwrite_removes_stale_tables_written_here(spark, out_dir):
    csr = to_csr(small_graph(spark), directed=True)
    stale = f"{out_dir}/g_indptr_old.parquet"
    spark.range(3).write.parquet(stale)
    fs.record_made(spark, stale)
    write_csr(csr, out_dir, "g", overwrite=True)
    assert not fs.exists(spark, stale)
    assert sorted(n for n in fs.list_names(spark, out_dir) if n.startswith("g_")) == sorted(
        f"{t}.parquet" for t in ["g_nodes", "g_mapping_nodes", "g_indptr_edges", "g_indices_edges", "g_metadata"])


def test_merge_equals_rebuild_and_is_idempotent(spark, out_dir):
    g = small_graph(spark)
    edges = g.edges["edges"]
    early, late = edges.where("w < 120"), edges.where("w >= 120")
    base = load_graph({"nodes": g.nodes["nodes"], "edges": early})
    write_csr(to_csr(base, directed=True), out_dir, "g")
    assert merge_edges(spark, out_dir, "g", "edges", late, "batch-1") is True
    assert merge_edges(spark, out_dir, "g", "edges", late, "batch-1") is False
    merged = read_csr(spark, out_dir, "g")
    full = to_csr(g, directed=True)
    assert [r.ptr for r in merged.indptr["edges"].orderBy("pos").collect()] == [
        r.ptr for r in full.edges["edges"].indptr.orderBy("pos").collect()]
    assert merged.metadata["n_edges"] == full.n_edges
    assert {r.holds for r in check_invariants(spark, merged).collect()} == {True}


def later_run(monkeypatch):
    """From here on nothing counts as made in this run, as in a new process."""
    monkeypatch.setattr(fs, "_LEDGER", set())


def test_a_later_run_overwrites_and_spares_other_graphs(spark, out_dir, monkeypatch):
    csr = to_csr(small_graph(spark), directed=True)
    write_csr(csr, out_dir, "g_u")
    write_csr(csr, out_dir, "g", overwrite=True)
    later_run(monkeypatch)
    write_csr(to_csr(small_graph(spark, 20), directed=True), out_dir, "g", overwrite=True)
    assert read_csr(spark, out_dir, "g").metadata["n_nodes"] == 20
    assert read_csr(spark, out_dir, "g_u").metadata["n_nodes"] == 50


def test_a_later_run_replaces_plain_tables(spark, out_dir, monkeypatch):
    g = small_graph(spark)
    ex.write_tables(g.nodes["nodes"], g.edges["edges"], out_dir)
    later_run(monkeypatch)
    paths = ex.write_tables(g.nodes["nodes"].limit(3), g.edges["edges"], out_dir)
    assert spark.read.parquet(paths["nodes"]).count() == 3


@pytest.mark.parametrize("steps", range(5))
def test_a_stopped_merge_is_finished_once(spark, out_dir, monkeypatch, steps):
    g = small_graph(spark)
    edges = g.edges["edges"]
    write_csr(to_csr(load_graph({"nodes": g.nodes["nodes"], "edges": edges.where("w < 120")}), directed=True), out_dir, "g")
    later_run(monkeypatch)
    rename, done = fs.rename, []

    def stopping(*args):
        if len(done) == steps:
            raise InterruptedError
        done.append(args)
        rename(*args)

    with monkeypatch.context() as stop:
        stop.setattr(fs, "rename", stopping)
        with pytest.raises(InterruptedError):
            merge_edges(spark, out_dir, "g", "edges", edges.where("w >= 120"), "late")
    later_run(monkeypatch)
    assert merge_edges(spark, out_dir, "g", "edges", edges.where("w >= 120"), "late") is False
    merged = read_csr(spark, out_dir, "g")
    assert merged.metadata["n_edges"] == edges.where("source != target").count()
    assert {r.holds for r in check_invariants(spark, merged).collect()} == {True}


@pytest.mark.parametrize("attributes", [[], ["mark"]], ids=["plain", "attributed"])
def test_binary_file_is_joined_without_fetching_its_parts(spark, out_dir, monkeypatch, attributes):
    """Ids and marks, made up for the test, that hold line feeds, returns and
    bytes that are no text."""
    ids = [10, 13, 0x0A0D0A0D, 0xFFFEFDFC, 0x80C3000A]
    nodes = spark.createDataFrame([(i, "\r\n") for i in ids], "id long, mark string").repartition(4)
    edges = spark.createDataFrame([(a, b) for a in ids for b in ids if a != b], "source long, target long")

    def refuse(frame, *args, **kwargs):
        raise AssertionError("rows of the file came to the driver")

    monkeypatch.setattr(type(nodes), "toLocalIterator", refuse)
    info = ex.write_binary(nodes, edges, f"{out_dir}/bytes.bin", node_attributes=attributes)
    data = open(info["path"].replace("file:", ""), "rb").read()
    marks = u32(1) + text("mark") + text("\r\n") * len(ids) if attributes else b""
    pairs = sorted((a, b) for a in ids for b in ids if a != b)
    assert data[20:] == u32(*sorted(ids)) + marks + u32(*[v for p in pairs for v in p])
