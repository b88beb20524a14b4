"""Conversion on small hand-built graphs: the users-and-cities example and
edge cases (isolated nodes, loops, dangling and null endpoints, parallel
edges, bad keys, mixed key types, limits, nested properties, hubs)."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from graphloom.model import PropertyGraph
from graphloom.operators.csr import GraphInputError, dense_ids, encode_edges, to_csr
from graphloom.operators.decode import from_csr, verify_offsets
from graphloom.operators.joins import lookup_join
from graphloom.sinks.csr_writer import write_csr
from graphloom.sources.csr_store import read_csr
from graphloom.sources.tables import NoEdgeTableError, load_graph


def ptrs(csr, e):
    return [r.ptr for r in csr.edges[e].indptr.orderBy("pos").collect()]


def indices(csr, e, cols=("target",)):
    from graphloom.operators.csr import build_indices

    enc = csr.edges[e]
    ix, _ = build_indices(enc.entries, enc.properties)
    return [tuple(r[c] for c in cols) for r in ix.orderBy("pos").collect()]


@pytest.fixture
def users_graph(spark):
    users = spark.createDataFrame(
        [(100, "Adam", 30), (250, "Karissa", 40), (75, "Noura", 25), (300, "Zhang", 50)],
        "id int, name string, age long")
    cities = spark.createDataFrame(
        [(500, "Guelph", 75000), (600, "Kitchener", 200000), (700, "Waterloo", 150000)],
        "id int, name string, population long")
    follows = spark.createDataFrame(
        [(100, 250, 2020), (300, 75, 2022), (250, 300, 2021), (100, 300, 2020)],
        "source int, target int, since int")
    livesin = spark.createDataFrame([(100, 700), (250, 700), (300, 600), (75, 500)], "source int, target int")
    tables = {"nodes_user": users, "nodes_city": cities, "edges_follows": follows, "edges_livesin": livesin}
    return load_graph(tables, endpoints={"follows": ("user", "user"), "livesin": ("user", "city")})


def test_users_and_cities_directed(spark, users_graph, out_dir):
    csr = to_csr(users_graph, directed=True)
    assert [r.original_node_id for r in csr.nodes["user"].mapping.orderBy("csr_index").collect()] == [75, 100, 250, 300]
    assert [r.original_node_id for r in csr.nodes["city"].mapping.orderBy("csr_index").collect()] == [500, 600, 700]
    assert ptrs(csr, "follows") == [0, 0, 2, 3, 4]
    assert indices(csr, "follows", ("target", "since")) == [(2, 2020), (3, 2020), (3, 2021), (0, 2022)]
    assert ptrs(csr, "livesin") == [0, 1, 2, 3, 4]
    assert indices(csr, "livesin") == [(0,), (2,), (2,), (1,)]
    assert (csr.n_nodes, csr.n_edges) == (7, 8)
    counts = dict(write_csr(csr, out_dir, "demo"))
    assert len(counts) == 9
    store = read_csr(spark, out_dir, "demo")
    assert store.metadata == {"n_nodes": 7, "n_edges": 8, "directed": True}
    assert {r.status for r in verify_offsets(spark, store).collect()} == {"holds"}
    decoded = from_csr(spark, store)
    got = sorted(tuple(r) for r in decoded["follows"].collect())
    assert got == sorted([(100, 250, 2020), (300, 75, 2022), (250, 300, 2021), (100, 300, 2020)])


def test_undirected_follows_and_mixed_types_refused(spark, users_graph):
    g = PropertyGraph(nodes={"user": users_graph.nodes["user"]}, edges={"follows": users_graph.edges["follows"]},
                      endpoints={"follows": ("user", "user")})
    csr = to_csr(g, directed=False)
    assert ptrs(csr, "follows") == [0, 1, 3, 5, 8]
    assert indices(csr, "follows") == [(3,), (2,), (3,), (1,), (3,), (0,), (1,), (2,)]
    with pytest.raises(GraphInputError):
        to_csr(users_graph, directed=False)


def graph(spark, nodes, edges, node_schema="id long", edge_schema="source long, target long"):
    n = spark.createDataFrame(nodes, node_schema)
    e = spark.createDataFrame(edges, edge_schema)
    return load_graph({"nodes": n, "edges": e})


def test_no_edge_table(spark):
    with pytest.raises(NoEdgeTableError):
        load_graph({"nodes": spark.range(3)})


def test_empty_tables(spark):
    csr = to_csr(graph(spark, [(1,), (2,), (3,)], []), directed=True)
    assert ptrs(csr, "edges") == [0, 0, 0, 0]
    csr = to_csr(graph(spark, [], []), directed=True)
    assert ptrs(csr, "edges") == [0]


def test_isolated_first_middle_last(spark):
    csr = to_csr(graph(spark, [(i,) for i in range(5)], [(1, 3), (3, 1)]), directed=True)
    assert ptrs(csr, "edges") == [0, 0, 1, 1, 2, 2]


def test_self_loops_and_equal_keys_across_types(spark):
    a = spark.createDataFrame([(5,), (6,)], "id long")
    b = spark.createDataFrame([(5,), (7,)], "id long")
    loops = spark.createDataFrame([(5, 5), (6, 6), (5, 6)], "source long, target long")
    cross = spark.createDataFrame([(5, 5), (6, 7)], "source long, target long")
    g = load_graph({"nodes_a": a, "nodes_b": b, "edges_loop": loops, "edges_cross": cross},
                   endpoints={"loop": ("a", "a"), "cross": ("a", "b")})
    csr = to_csr(g, directed=True)
    assert csr.edges["loop"].count == 1 and csr.edges["cross"].count == 1
    csr = to_csr(g, directed=True, self_loops="same_type")
    assert csr.edges["loop"].count == 1 and csr.edges["cross"].count == 2


def test_dangling_and_null_dropped_or_strict(spark):
    g = graph(spark, [(1,), (2,)], [(1, 2), (1, 9), (None, 2), (2, None)])
    assert to_csr(g, directed=True).edges["edges"].count == 1
    with pytest.raises(GraphInputError):
        to_csr(g, directed=True, strict=True)


def test_parallel_edges_both_directions_undirected(spark):
    csr = to_csr(graph(spark, [(1,), (2,)], [(1, 2), (2, 1)]), directed=False)
    assert csr.edges["edges"].count == 4
    assert ptrs(csr, "edges") == [0, 2, 4]


@pytest.mark.parametrize("rows", [[(1,), (1,), (2,)], [(1,), (None,)]])
def test_bad_keys_raise(spark, rows):
    with pytest.raises(GraphInputError):
        to_csr(graph(spark, rows, [(1, 2)]), directed=True)


def test_string_key_against_integer_key(spark):
    people = spark.createDataFrame([(1,), (2,)], "id long")
    places = spark.createDataFrame([("1",), ("x",)], "key string")
    visits = spark.createDataFrame([(1, "1"), (2, "x"), (2, "nowhere")], "source long, target string")
    g = load_graph({"nodes_p": people, "nodes_q": places, "edges_v": visits}, endpoints={"v": ("p", "q")})
    csr = to_csr(g, directed=True)
    assert csr.edges["v"].count == 2


def test_limit_over_two_tables_undirected(spark):
    n = spark.createDataFrame([(i,) for i in range(10)], "id long")
    e1 = spark.createDataFrame([(i, i + 1) for i in range(9)], "source long, target long")
    e2 = spark.createDataFrame([(i, 9 - i) for i in range(4)], "source long, target long")
    g = load_graph({"nodes": n, "edges_a": e1, "edges_b": e2},
                   endpoints={"a": ("nodes", "nodes"), "b": ("nodes", "nodes")})
    csr = to_csr(g, directed=False, limit_rels=5)
    assert csr.edges["a"].count == 4 and csr.edges["b"].count == 4


def test_nested_properties_round_trip(spark, out_dir):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    edges = spark.createDataFrame(
        [(1, 2, decimal.Decimal("1.50"), ["a", "b"], {"k": 1}, (1.0, "x")),
         (2, 3, None, None, None, None),
         (3, 1, decimal.Decimal("2.00"), [], {}, (None, None))],
        "source long, target long, fee decimal(10,2), tags array<string>, attrs map<string,int>, "
        "st struct<a:double,b:string>")
    csr = to_csr(load_graph({"nodes": nodes, "edges": edges}), directed=True)
    write_csr(csr, out_dir, "nested")
    decoded = from_csr(spark, read_csr(spark, out_dir, "nested"))["edges"]
    got = {r.source: (r.fee, r.tags, r.attrs, r.st and tuple(r.st)) for r in decoded.collect()}
    assert got[1] == (decimal.Decimal("1.50"), ["a", "b"], {"k": 1}, (1.0, "x"))
    assert got[2] == (None, None, None, None)
    assert got[3] == (decimal.Decimal("2.00"), [], {}, (None, None))


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_star_hub_independent_of_partitions(spark, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        spokes = [(0, i) for i in range(1, 400)] + [(i, 0) for i in range(1, 50)]
        csr = to_csr(graph(spark, [(i,) for i in range(400)], spokes), directed=True)
        p = ptrs(csr, "edges")
        assert p[:3] == [0, 399, 400] and p[-1] == 448 and len(p) == 401
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_hot_key_split_path_matches_broadcast(spark):
    spark.conf.set("graphloom.join.broadcastRows", "0")
    try:
        spokes = [(i, 0) for i in range(1, 300)] + [(i, i + 1) for i in range(1, 299)]
        csr = to_csr(graph(spark, [(i,) for i in range(300)], spokes), directed=True)
        assert csr.edges["edges"].count == 299 + 298
        assert ptrs(csr, "edges")[:4] == [0, 0, 2, 4]
    finally:
        spark.conf.unset("graphloom.join.broadcastRows")


def test_unsigned_keys_beyond_the_signed_range(spark):
    top = 2**64 - 1
    nodes = spark.createDataFrame([(1,), (2,)], "id long").selectExpr(f"cast({top} as decimal(20,0)) - id as id")
    edges = spark.range(1).selectExpr(f"cast({top - 1} as decimal(20,0)) as source", f"cast({top - 2} as decimal(20,0)) as target")
    ids = dense_ids(nodes)
    assert [tuple(r) for r in encode_edges(edges, ids, ids, []).collect()] == [(1, 0)]


def test_left_lookup_keeps_rows_without_a_key(spark):
    spark.conf.set("graphloom.join.broadcastRows", "0")
    try:
        left = spark.createDataFrame([(None, 1), (5, 2), (6, 3)], "k long, v long")
        right = spark.createDataFrame([(5, "five")], "k long, name string")
        got = {r.v: r.name for r in lookup_join(left, "k", right, 1, "left").collect()}
    finally:
        spark.conf.unset("graphloom.join.broadcastRows")
    assert got == {1: None, 2: "five", 3: None}
