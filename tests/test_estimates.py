"""Approximate and sampled jobs checked against exact answers and their
stated error bounds, and plan shapes checked for scale hazards."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from compare import rows_of_spark
from graphloom.functions.ordering import ordinal, prefix_sum
from graphloom.plans import follows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_followers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = follows.valid_follow_rows(spark, folder)
    exact = {r.target: r.n for r in rows.groupBy("target").agg(F.countDistinct("source").alias("n")).collect()}
    est = {r.id: r.followers_estimate for r in follows.approx_distinct_followers(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_out_degree_quantiles_rank_bound(spark, small):
    enc, entries, _ = follows.valid_follows(spark, small)
    degs = sorted(r.deg for r in follows.fill_degrees(spark, follows.out_degrees(entries), enc.count).collect())
    n = len(degs)
    for r in follows.approx_out_degree_quantiles(spark, small).collect():
        ranks = [i + 1 for i, d in enumerate(degs) if d == r.degree]
        assert ranks and any(abs(k - r.quantile * n) <= 0.01 * n + 1 for k in ranks)


def test_sample_bounds_and_determinism(spark, data_root):
    folder = f"{data_root}/sf0.1"
    v = follows.valid_follow_rows(spark, folder).count()
    a = follows.sample_follows(spark, folder)
    n = a.count()
    assert abs(n - 0.01 * v) <= 5 * math.sqrt(0.0099 * v)
    assert rows_of_spark(a) == rows_of_spark(follows.sample_follows(spark, folder))


def test_ordinal_and_prefix_sum_are_exact_and_not_single_partition(spark):
    df = spark.range(0, 5000, numPartitions=5).select(((F.col("id") * 7919) % 5003).alias("k"))
    ranked, n = ordinal(df, [F.col("k").asc()])
    rows = ranked.collect()
    assert n == 5000 and sorted(r.pos for r in rows) == list(range(5000))
    assert all(a.k <= b.k for a, b in zip(sorted(rows, key=lambda r: r.pos), sorted(rows, key=lambda r: r.pos)[1:]))
    counts = spark.createDataFrame([(i % 37, 1) for i in range(500)], "node long, c long")
    ptr, total = prefix_sum(spark, counts, "node", "c", 40)
    got = [r.ptr for r in ptr.orderBy("pos").collect()]
    want = [sum(1 for i in range(500) if i % 37 < p) for p in range(41)]
    assert got == want and total == 500
    wide = spark.range(0, 200_000).select((F.col("id") % 100_000).alias("node"), F.lit(1).alias("c"))
    wide_ptr, wide_total = prefix_sum(spark, wide, "node", "c", 100_000)
    assert wide_total == 200_000
    assert "SinglePartition" not in _plan(ranked) and "SinglePartition" not in _plan(wide_ptr)


def test_expand_uses_no_nested_loop_join(spark):
    from graphloom.functions.ordering import owner_of_positions

    indptr = spark.createDataFrame([(0, 0), (1, 0), (2, 3), (3, 3), (4, 5)], "pos long, ptr long")
    entries = spark.createDataFrame([(j, j * 10) for j in range(5)], "pos long, target long")
    owned = owner_of_positions(spark, indptr, entries, 4, 5)
    assert sorted((r.pos, r.csr_source) for r in owned.collect()) == [(0, 1), (1, 1), (2, 1), (3, 3), (4, 3)]
    plan = _plan(owned)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_size_settings_may_carry_a_unit(spark):
    from graphloom.session import broadcast_row_limit, byte_setting

    name, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for value, size in (("16m", 16 << 20), ("1024", 1024), ("-1", -1), ("3kb", 3 << 10)):
            spark.conf.set(name, value)
            assert byte_setting(spark, name, "0") == size
            assert broadcast_row_limit(spark) == max(size, 0) // 48
    finally:
        spark.conf.set(name, before)
