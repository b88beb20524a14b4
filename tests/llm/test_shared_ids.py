"""Near copies in tables whose documents share identifiers."""

from __future__ import annotations

from graphloom.llm import shingle_join


def test_different_texts_under_one_id_both_stay(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(1, one), (1, two), (1, two + " end"), (2, one + " end"), (5, two + " more"), (None, two), (None, three), (None, three), (7, None), (7, "")]
    kept = shingle_join.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), (r.text or "")[:1]) for r in kept) == [("1", "a"), ("1", "b"), ("7", ""), ("7", ""), ("None", "c")]
