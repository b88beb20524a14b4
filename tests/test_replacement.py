"""Replacing, sharing and shrinking stored graphs across runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.operators.csr import to_csr
from graphloom.operators.decode import check_invariants, from_csr, verify_offsets
from graphloom.operators.erase import erase_nodes
from graphloom.operators.incremental import merge_edges
from graphloom.sinks.csr_writer import SIDECAR, write_csr
from graphloom.sources.csr_store import read_csr
from graphloom.sources.tables import load_graph


def two_types(spark, n=60, skip=()):
    """People who know each other and live in towns; every third knows person 0."""
    people = [(i, i % 10) for i in range(n) if i not in skip]
    knows = [(i, j, k) for i in range(n) for k, j in enumerate((0 if i % 3 == 0 else i + 1, (i * 7) % n, (i * 7) % n))]
    return load_graph(
        {"nodes_person": spark.createDataFrame(people, "id long, age int"),
         "nodes_town": spark.createDataFrame([(f"t{i}",) for i in range(4)], "name string"),
         "edges_knows": spark.createDataFrame(knows, "source long, target long, w int"),
         "edges_lives": spark.createDataFrame([(i, f"t{i % 5}") for i in range(n)], "source long, target string")},
        endpoints={"knows": ("person", "person"), "lives": ("person", "town")})


def contents(spark, folder, prefix):
    store = read_csr(spark, folder, prefix)
    tables = {}
    for group in (store.nodes, store.mappings, store.indptr, store.indices):
        for name, df in group.items():
            tables[len(tables), name] = [tuple(r) for r in df.orderBy("pos").collect()]
    return store.metadata, tables


def later_run(monkeypatch):
    """From here on nothing counts as made in this run, as in a new process."""
    monkeypatch.setattr(fs, "_LEDGER", set())


def test_two_graphs_in_one_folder_both_decode(spark, out_dir):
    small = load_graph({"nodes": spark.range(5), "edges": spark.createDataFrame([(0, 1), (3, 4)], "source long, target long")})
    write_csr(to_csr(two_types(spark), directed=True), out_dir, "g")
    write_csr(to_csr(small, directed=False), out_dir, "g_u")
    write_csr(to_csr(two_types(spark), directed=True), out_dir, "g", overwrite=True)
    assert from_csr(spark, read_csr(spark, out_dir, "g_u"))["edges"].count() == 4
    assert set(from_csr(spark, read_csr(spark, out_dir, "g"))) == {"knows", "lives"}
    assert len(fs.read_text(spark, f"{out_dir}/{SIDECAR}").splitlines()) == 6


def test_a_later_run_leaves_nothing_of_an_older_build(spark, out_dir, monkeypatch):
    old, clean = f"{out_dir}/old", f"{out_dir}/clean"
    graph = two_types(spark)
    write_csr(to_csr(two_types(spark, 20), directed=True), old, "g")
    merge_edges(spark, old, "g", "knows", graph.edges["knows"].limit(5), "batch")
    fs.mkdirs(spark, f"{old}/_staging-stopped")
    later_run(monkeypatch)
    for folder in (old, clean):
        write_csr(to_csr(graph, directed=True), folder, "g", overwrite=True)
    assert contents(spark, old, "g") == contents(spark, clean, "g")
    assert sorted(n for n in fs.list_names(spark, old) if n != "_commits") == fs.list_names(spark, clean)
    assert fs.list_names(spark, f"{old}/_written") == fs.list_names(spark, f"{clean}/_written")
    assert merge_edges(spark, old, "g", "knows", graph.edges["knows"].limit(5), "batch")  # forgotten with the old build


@pytest.mark.parametrize("later,limit", [(False, "0"), (True, "1000")])  # without and with broadcast joins
def test_erasure_equals_a_build_without_the_nodes(spark, out_dir, monkeypatch, later, limit):
    spark.conf.set("graphloom.join.broadcastRows", limit)
    try:
        gone = [i for i in range(60) if i % 10 < 3]
        write_csr(to_csr(two_types(spark), directed=True), f"{out_dir}/a", "g")
        write_csr(to_csr(two_types(spark, skip=gone), directed=True), f"{out_dir}/b", "g")
        if later:
            later_run(monkeypatch)
        erased = erase_nodes(spark, f"{out_dir}/a", "g", "person", F.col("age") < 3)
        assert erased.nodes == len(gone) and (erased.remains is not None) == later
        assert contents(spark, f"{out_dir}/a", "g") == contents(spark, f"{out_dir}/b", "g")
        store = read_csr(spark, f"{out_dir}/a", "g")
        assert {r.holds for r in check_invariants(spark, store).collect()} == {True}
        assert {r.status for r in verify_offsets(spark, store).collect()} == {"holds"}
        assert erase_nodes(spark, f"{out_dir}/a", "g", "person", F.col("age") < 3).nodes == 0
    finally:
        spark.conf.unset("graphloom.join.broadcastRows")
