"""Packing, vector searches and tool calls on small made-up rows."""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from graphloom.llm import neighbours, packing, tool_calls, top_k


def test_pieces_tile_documents_and_sequences(spark):
    vocabulary = packing.read_vocabulary()
    texts = [None, "", "It's 42 naïve CAFÉS, ÀÉ don't!", "word " * 9000, "so <|endoftext|> on", "日本語 ß ﬁ İx", "a\x1cb c é"] + [f"text {i} " * (i % 90) for i in range(300)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), vocabulary).collect()
    whole = Tokenizer.from_str(vocabulary)
    ids = [whole.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for t in texts]
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (len(own), zlib.crc32(own.tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
    assert {d: sum(r.length for r in some) for d, some in by_doc.items()} == {d: len(i) for d, i in enumerate(ids)}
    for some in by_sequence.values():
        at = 0
        for r in sorted(some, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=16) * (1 + i % 3)).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 460)]
    return rows, spark.createDataFrame(rows + [(1000, None), (1020, [0.0] * 16), (1040, [None] * 16), (1060, [float("nan")] * 16)], "vec_id long, embedding array<double>")


def test_top_products_are_exact(vectors):
    rows, table = vectors
    ids, x = np.array([i for i, _ in rows] + [1020]), np.floor(256 * np.array([v for _, v in rows] + [[0.0] * 16]))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_inner_products(table, every=20).collect()}
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert [got[ids[q], k + 1] for k in range(5)] == [(ids[i], scores[i]) for i in order]


def test_neighbours_have_high_recall(vectors):
    rows, table = vectors
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    got: dict[int, set[int]] = {}
    for r in neighbours.nearest(table).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        scores[ids == ids[q]] = -np.inf
        hits.append(len(got[ids[q]] & set(ids[np.lexsort((ids, -np.round(scores, 9)))[:20]].tolist())) / 20)
    assert set(got) == set(ids[ids % 20 == 0].tolist()) and np.mean(hits) >= 0.9


@pytest.mark.parametrize("spread", [0.0, 0.2, 0.5])
def test_recall_does_not_depend_on_equal_lengths(spark, spread):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 64))[rng.integers(0, 40, 2000)] + 1.5 * rng.normal(size=(2000, 64))
    x *= (np.exp(spread * rng.normal(size=2000)) / np.linalg.norm(x, axis=1))[:, None]
    x[7] *= 2
    got: dict[int, set[int]] = {}
    for r in neighbours.nearest(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in range(0, 2000, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits.append(len(got[q] & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(hits) >= 0.9


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 25)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in neighbours.nearest(table.where("vec_id > 15")).orderBy("rank").collect()] == [24, 23, 22, 21, 19, 18, 17, 16]


def test_tool_calls(spark):
    def call(name: str, **arguments: object) -> str:
        return json.dumps({"tool_calls": [{"id": name, "name": "add", "arguments": arguments}]})

    rows = [(1, 1, "assistant", call("b", y=2, x="${a}")), (1, 0, "assistant", call("a", y=1, x="q\"1")), (1, 2, "tool", '{"tool_call_id": "a", "content": "3"}'),
            (1, 3, "tool", '{"tool_call_id": "z"}'), (2, 0, "assistant", call("a", x="${b}", y="no")), (2, 1, "assistant", call("b", x="${a}")),
            (2, 2, "assistant", "{broken tool_calls"), (None, 0, "tool", None)]
    takes = tool_calls.tool_parameters(spark, {"add": {"x": ("string", True), "y": ("integer", True)}})
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), takes).collect()}
    assert {k: (r.depth, r.errors) for k, r in got.items()} == {
        (1, "a"): (0, []), (1, "b"): (1, ["no result"]), (1, "z"): (None, ["no call"]),
        (2, "a"): (None, ["not integer: y", "no result", "circular"]), (2, "b"): (None, ["missing y", "no result", "circular"])}
    assert got[1, "a"].json == '{"arguments":{"x":"q\\"1","y":1},"id":"a","name":"add","result":"3"}'


def test_vocabulary_is_a_parameter():
    assert packing.read_vocabulary(os.environ["TOKENIZER_DIR"]).startswith("{")


def test_ids_are_those_of_the_plain_tokenizer():
    vocabulary = packing.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    # Texts made up for the test, some with names of special tokens.
    texts = ["end <|endoftext|> here", "", "a<|startoftext|>b It's", "<|ENDOFTEXT|>", "Été 12!", "<|endoftext|>", "plain words"]
    ids, starts = packing.WordEncoder(vocabulary).texts(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
