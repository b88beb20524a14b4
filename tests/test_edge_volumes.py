"""Edge volumes with subtotals, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from graphloom.functions import ordering
from graphloom.plans.activity import edge_volume_rollup


def test_volumes_are_grouped_in_more_tasks_as_tables_grow(spark, out_dir, monkeypatch):
    days = [dt.datetime(2031, 5, 1 + i % 3, i % 24) for i in range(60)]
    follows = [(i % 7 or None, day, ("app", "mail", None)[i % 4 % 3]) for i, day in enumerate(days)]
    moves = [(i % 5, None if i % 6 == 0 else day.date()) for i, day in enumerate(days)]
    visits = [(i % 11, day) for i, day in enumerate(days)]
    for name, rows, schema in (
        ("follows", follows, "source long, created_at timestamp_ntz, channel string"),
        ("lives_in", moves, "source long, since date"),
        ("attended", visits, "source long, attended_at timestamp_ntz"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/edges_{name}.parquet")
    edges = [("follows", day.date(), channel, source) for source, day, channel in follows]
    edges += [("lives_in", day, None, source) for source, day in moves]
    edges += [("attended", day.date(), None, source) for source, day in visits]
    groups = defaultdict(list)
    for *columns, source in edges:
        for level in range(4):
            groups[(level, *columns[:level], *[None] * (3 - level))].append(source)

    monkeypatch.setattr(ordering, "GROUPED_BYTES", 100)
    volumes = edge_volume_rollup(spark, out_dir)
    got = {tuple(r)[:4]: (r.edges, r.sources) for r in volumes.collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in groups.items()}
    plan = volumes._jdf.queryExecution().optimizedPlan().toString()
    tasks = [int(line.rsplit(", ", 1)[1]) for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert tasks and min(tasks) > 8
