"""Property: storing a random graph and decoding it again gives exactly its
valid edges (mirrored when undirected), whatever the shuffle width."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphloom.operators.csr import to_csr
from graphloom.operators.decode import check_invariants, from_csr
from graphloom.session import new_run_dir
from graphloom.sinks.csr_writer import write_csr
from graphloom.sources.csr_store import read_csr
from graphloom.sources.tables import load_graph

keys = st.lists(st.integers(min_value=-50, max_value=10**12), min_size=0, max_size=25, unique=True)


@st.composite
def graphs(draw):
    nodes = draw(keys)
    pool = nodes + draw(st.lists(st.integers(min_value=-60, max_value=60), max_size=3))
    endpoint = st.one_of(st.none(), st.sampled_from(pool)) if pool else st.none()
    edges = draw(st.lists(st.tuples(endpoint, endpoint, st.integers(0, 3)), max_size=60))
    return nodes, edges, draw(st.booleans()), draw(st.sampled_from(["1", "3", "8"]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs())
def test_round_trip(spark, case):
    nodes, edges, directed, width = case
    spark.conf.set("spark.sql.shuffle.partitions", width)
    try:
        n = spark.createDataFrame([(k,) for k in nodes], "id long")
        e = spark.createDataFrame(edges, "source long, target long, w int")
        csr = to_csr(load_graph({"nodes": n, "edges": e}), directed=directed)
        out = new_run_dir(spark, "prop") + "/g_csr"
        write_csr(csr, out, "g")
        store = read_csr(spark, out, "g")
        assert {r.holds for r in check_invariants(spark, store).collect()} == {True}
        got = Counter(tuple(r) for r in from_csr(spark, store)["edges"].collect())
        keyset = set(nodes)
        valid = [(s, t, w) for s, t, w in edges if s in keyset and t in keyset and s != t]
        if not directed:
            valid += [(t, s, w) for s, t, w in valid]
        assert got == Counter(valid)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
