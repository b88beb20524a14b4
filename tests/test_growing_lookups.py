"""Lookups and groupings of follows that are too many for the usual number of
tasks, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from graphloom.functions import ordering
from graphloom.operators import joins
from graphloom.operators.csr import to_csr
from graphloom.operators.decode import from_csr
from graphloom.plans import exports
from graphloom.plans.follows import follows, follows_growth_diff, stored_follows_csr
from graphloom.plans.social import account_graph
from graphloom.sources.csr_store import read_csr


@pytest.fixture
def tables(spark, out_dir):
    """Follows with a hub, repeated rows, loops, and null and unknown ends."""
    spark.conf.set("graphloom.join.broadcastRows", "0")
    day = dt.datetime(2025, 6, 30)
    rows = [(i % 40, 7 if i % 3 else i % 23, day + dt.timedelta(days=i % 3)) for i in range(300)]
    rows += [(None, 3, day), (4, None, day), (99, 5, day), (5, 99, day), (None, None, day)]
    spark.createDataFrame([(i, "chess") for i in range(40)], "id long, club string").write.parquet(f"{out_dir}/nodes_account.parquet")
    spark.createDataFrame(rows, "source long, target long, created_at timestamp_ntz").write.parquet(f"{out_dir}/edges_follows.parquet")
    yield out_dir, rows
    spark.conf.unset("graphloom.join.broadcastRows")


def test_growth_is_worked_out_in_more_tasks_as_follows_grow(spark, tables, monkeypatch):
    folder, rows = tables
    monkeypatch.setattr(ordering, "GROUPED_BYTES", 100)
    valid = [r for r in rows if None not in r and 99 not in r and r[0] != r[1]]
    after = Counter(r[:2] for r in valid)
    before = Counter(r[:2] for r in valid if r[2] < dt.datetime(2025, 7, 1))
    diff = follows_growth_diff(spark, folder)
    got = {(r.source, r.target): (r.rows_before, r.rows_after, r.added) for r in diff.collect()}
    assert got == {p: (before[p], n, n - before[p]) for p, n in after.items() if n != before[p]}
    plan = diff._jdf.queryExecution().optimizedPlan().toString()
    tasks = [int(line.rsplit(", ", 1)[1]) for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(tasks) > 2 and min(tasks) > 8  # both lookups and the grouping


def test_frequent_keys_are_counted_before_any_join(spark, tables, monkeypatch):
    folder, rows = tables
    seen = []
    count = joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", lambda df, *a: seen.append(df) or count(df, *a))
    got = {r.output: r.rows for r in exports.write_bulk_load(spark, folder).collect()}
    assert got == {"nodes": 40, "edges": 300, "rejected_edges": 5}
    assert len(seen) == 2
    store = read_csr(spark, stored_follows_csr(spark, folder, follows(spark, folder)), "social")
    rebuilt = Counter(tuple(r) for r in from_csr(spark, store)["follows"].collect())
    assert rebuilt == Counter(r for r in rows if None not in r and 99 not in r and r[0] != r[1])
    assert len(seen) == 6
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in seen)


def test_encoded_edges_are_kept_as_a_table(spark, tables):
    folder, rows = tables
    entries = to_csr(account_graph(spark, folder), directed=True).edges["follows"].entries
    assert entries.inputFiles()  # a checkpoint has none
    assert entries.count() == sum(None not in r and 99 not in r and r[0] != r[1] for r in rows)
