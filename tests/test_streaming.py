"""Streams over small files landing one after another: the daily counter
against the watermark policy computed in plain Python, and de-duplication."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from graphloom import fs
from graphloom.streaming.daily import DailyWatermarkCounter, run_daily
from graphloom.streaming.dedup import deduplicate, run_to_files
from graphloom.streaming.sessions import SessionStore, run_sessions

SCHEMA = "source long, target long, created_at timestamp_ntz, ingested_at timestamp_ntz"


def T(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


# Rows invented for the test: (source, target, event time, arrival time).
BATCHES = [
    [(1, 2, T(0, 1), T(0, 2)), (2, 3, T(1, 5), T(1, 6)), (3, 4, T(4, 0), T(4, 1)), (1, 2, T(0, 1), T(0, 2))],
    [(4, 5, T(1, 1), T(4, 2)), (5, 6, T(3, 0), T(4, 3)), (9, 1, T(0, 3), T(4, 3))],
    [(6, 7, T(6, 0), T(6, 1)), (7, 8, T(2, 0), T(6, 2)), (8, 9, T(5, 0), T(6, 2))],
]


def expected_days(rows):
    out = Counter()
    for r in rows:
        earlier = [x[2] for x in rows if x[3] < r[3]]
        m = max(earlier) if earlier else None
        day = r[2].date()
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        late = m is not None and end <= m - dt.timedelta(days=2)
        out[(day, "late" if late else "kept")] += 1
    days = sorted({d for d, _ in out})
    return [(d, out[(d, "kept")], out[(d, "late")]) for d in days]


def land(spark, root, batches):
    landing = f"{root}/landing"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/chunk{i}")
        part = [n for n in fs.list_names(spark, f"{root}/chunk{i}") if n.startswith("part-")][0]
        fs.mkdirs(spark, landing)
        fs.rename(spark, f"{root}/chunk{i}/{part}", f"{landing}/c{i}.parquet")
    return landing


def test_daily_counts_follow_the_policy_across_restart(spark, out_dir):
    counter = DailyWatermarkCounter(f"{out_dir}/state")
    landing = land(spark, out_dir, BATCHES[:2])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    run_daily(stream, counter, f"{out_dir}/chk", "daily_a")
    land(spark, out_dir + "/more", BATCHES[2:])
    fs.rename(spark, f"{out_dir}/more/landing/c0.parquet", f"{landing}/c2.parquet")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    run_daily(stream, counter, f"{out_dir}/chk", "daily_b")
    got = sorted(tuple(r) for r in counter.days(spark).select("day", "follows", "late_dropped").collect())
    assert got == expected_days([r for b in BATCHES for r in b])
    emitted = [r.day for r in counter.emitted(spark).collect()]
    assert len(emitted) == len(set(emitted))


def test_dedup_keeps_each_distinct_row_once(spark, out_dir):
    landing = land(spark, out_dir, BATCHES)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    run_to_files(deduplicate(stream), f"{out_dir}/sink", f"{out_dir}/chk", "dedup_t")
    got = Counter(tuple(r) for r in spark.read.parquet(f"{out_dir}/sink").collect())
    assert got == Counter(set(r for b in BATCHES for r in b))


def test_dedup_keeps_rows_that_arrive_long_after_later_ones(spark, out_dir):
    landing = land(spark, out_dir, BATCHES[::-1] + [BATCHES[0]])
    for k in range(2):  # the second run restarts from the checkpoint
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        run_to_files(deduplicate(stream), f"{out_dir}/sink", f"{out_dir}/chk", f"dedup_late_{k}")
    got = Counter(tuple(r) for r in spark.read.parquet(f"{out_dir}/sink").collect())
    assert got == Counter(set(r for b in BATCHES for r in b))


def expected_sessions(rows, gap):
    out = []
    for key in {r[0] for r in rows if None not in r[:3]}:
        mine = sorted(r[1:3][::-1] for r in rows if r[0] == key and None not in r[:3])
        groups = [[mine[0]]]
        for before, row in zip(mine, mine[1:]):
            if row[0] - before[0] > gap:
                groups.append([])
            groups[-1].append(row)
        out += [(key, g[0][0], g[-1][0], len(g), len({m for _, m in g})) for g in groups]
    return sorted(out)


def test_sessions_do_not_depend_on_arrival(spark, out_dir):
    """Late rows join sessions, a pause of just the gap doesn't end one, and a
    batch that is stored twice counts once."""
    moment = dt.timedelta(microseconds=1)
    # made up for the test: (key, member, time, arrival)
    rows = [[(1, 2, T(5), None), (1, 2, T(7), None), (2, 3, T(0), None), (2, 3, T(1), None), (3, 4, T(0, 23), None), (3, 5, T(1, 23) + moment, None)],
            [(1, 9, T(6), None), (1, 2, T(5), None), (None, 2, T(5), None), (4, None, T(5), None), (5, 1, T(-400, 7), None)],
            [(3, 4, T(30), None), (2, 8, T(-1), None), (1, 7, T(8, 1), None)]]
    store = SessionStore(f"{out_dir}/store", "source", "target", "created_at")
    landing = land(spark, out_dir, rows[:2])
    for k in range(2):
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        run_sessions(stream, store, f"{out_dir}/chk", f"sessions_{k}")
        if k == 0:
            land(spark, out_dir + "/more", rows[2:])
            fs.rename(spark, f"{out_dir}/more/landing/c0.parquet", f"{landing}/c2.parquet")
    store(spark.read.schema(SCHEMA).parquet(f"{landing}/c2.parquet"), 2)
    got = sorted(tuple(r) for r in store.sessions(spark).collect())
    assert got == expected_sessions([r for b in rows for r in b], dt.timedelta(days=1))
