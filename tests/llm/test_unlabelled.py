"""Language identification without any labelled text."""

from __future__ import annotations

import pytest

from graphloom.llm import language


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_without_labels_stay(spark, label):
    rows = [(1, "a clean text", label), (2, "schön", label), (3, "12 !", label), (4, None, label), (5, "", label)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.reject_unknown(docs, language.train(docs)).collect()
    assert sorted(tuple(r) for r in kept) == rows[:2]
