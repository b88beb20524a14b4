"""Vector searches on tables whose rows occur more than once."""

from __future__ import annotations

import numpy as np
import pytest

from graphloom.llm import neighbours, top_k


@pytest.mark.parametrize("shard", [16_384, 40])
def test_copies_take_no_places(spark, monkeypatch, shard):
    monkeypatch.setattr(top_k, "SHARD", shard)
    x = np.random.default_rng(4).normal(size=(120, 64))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    for search in (top_k.top_inner_products, neighbours.nearest):
        once = sorted(map(tuple, search(table, every=20, k=5).collect()))
        many = sorted(map(tuple, search(table.unionByName(table).unionByName(table), every=20, k=5).collect()))
        assert len(once) == 6 * 5
        assert [r[:3] for r in many] == [r[:3] for r in once]


def test_best_row_of_an_id_counts(spark):
    rows = [(0, [1.0, 0.0])] + [(i, [float(i * n), 1.0]) for i in range(1, 8) for n in (1, 2, 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [r.vec_id for r in top_k.top_inner_products(table).orderBy("rank").collect()] == [7, 6, 5, 4, 3]
    assert [(r.vec_id, r.score) for r in neighbours.nearest(table, k=3).orderBy("rank").collect()] == [(7, 21.0), (6, 18.0), (5, 15.0)]
