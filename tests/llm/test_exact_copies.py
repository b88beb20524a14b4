"""Exact copies, compared with a plain dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from graphloom.llm.exact_copies import find_copies, merge_sorted, pack_filter, unpack_filter

# Texts made up for the test: copies that differ in white space only, nulls, a long text, ids that repeat.
TEXTS = [
    (5, "one  two"), (3, "one two"), (9, "one\t\r\ntwo"), (4, "One two"), (7, None), (8, ""), (1, " "), (2, "  "),
    (6, "word " * 50_000), (10, "word\n" * 50_000), (11, " one two"), (None, "one two"), (3, "one two"),
    (None, "nobody"), (None, "nobody"), (12, "alone"),
]


def expected(rows):
    """Of each text: its rows, and the smallest id."""
    groups = {}
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append(doc_id)
    return {k: (min((i for i in ids if i is not None), default=None), sorted(ids, key=repr)) for k, ids in groups.items()}


@pytest.mark.parametrize("limit", ["1000", "0"])  # with and without broadcast joins
def test_groups_of_equal_texts(spark, limit):
    rows = TEXTS * 3 + [(100 + i, f"text {i % 70}") for i in range(200)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, row int, copies string")
    spark.conf.set("graphloom.join.broadcastRows", limit)
    try:
        got = find_copies(docs.repartition(5)).collect()
    finally:
        spark.conf.unset("graphloom.join.broadcastRows")
    want = expected(rows)
    assert len(got) == len(rows)
    for sha, (keep, ids) in want.items():
        group = [r for r in got if r.text_sha256 == sha]
        assert sorted((r.doc_id for r in group), key=repr) == ids
        assert {r.keep_id for r in group} == ({keep} if len(ids) > 1 else set(ids))
        assert {r.group_size for r in group} == {len(ids)}
        assert [r.doc_id for r in group if r.kept] == [keep]


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(5)
    for bits, size in ((40, 1000), (20, 3), (33, 1), (8, 300), (6, 64)):
        drawn = [rng.integers(0, 1 << bits, size).astype(np.uint64) for _ in range(3)]
        parts = [np.unique(d, return_counts=True) for d in drawn]
        stored = [unpack_filter(bits, *pack_filter(k, c, bits)) for k, c in parts]
        for (k, c), (k2, c2) in zip(parts, stored):
            assert (k == k2).all() and (c == c2).all()
        keys, counts = merge_sorted(*zip(*stored))
        want = np.unique(np.concatenate(drawn), return_counts=True)
        assert (keys == want[0]).all() and (counts == want[1]).all()


def test_unique_texts_are_not_shuffled(spark):
    from graphloom.llm.exact_copies import texts_to_compare

    texts = spark.createDataFrame([(1, "a"), (2, "b"), (1, "c")], "fingerprint long, text string")
    suspects = spark.createDataFrame([(1,)], "fingerprint long")
    spark.conf.set("graphloom.join.broadcastRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compared = texts_to_compare(texts, suspects, [])
        assert "SortMergeJoin" not in compared._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.text for r in compared.collect()) == ["a", "c"]
    finally:
        spark.conf.unset("graphloom.join.broadcastRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
