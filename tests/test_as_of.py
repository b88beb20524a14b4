"""As-of joins with a long key, ties, nulls and missing keys."""

from __future__ import annotations

import random

from graphloom.operators.as_of import as_of_join


def test_latest_earlier_entry_of_a_split_key(spark):
    rng = random.Random(4)
    keys = [1] * 40 + [2, 3, 4, 5, None]  # most rows share one key
    rows = [(rng.choice(keys), rng.choice([None, *range(60)]), i) for i in range(3000)]
    entries = [(rng.choice([1, 1, 1, 2, 4, 6, None]), rng.choice([None, *range(0, 60, 7)]), rng.randrange(9)) for _ in range(40)]
    got = as_of_join(spark.createDataFrame(rows, "k int, t int, part int"), spark.createDataFrame(entries, "k int, since int, v int"),
                     "k", "t", "since", ["v"]).collect()

    def expected(k, t):
        fits = [(-1 if s is None else s, -v) for key, s, v in entries if None not in (k, t) and key == k and (s is None or s <= t)]
        since, value = max(fits, default=(None, None))
        return (None, None) if since is None else (-value, None if since < 0 else since)

    assert sorted(map(tuple, got), key=lambda r: r[2]) == [(k, t, i, *expected(k, t)) for k, t, i in rows]
