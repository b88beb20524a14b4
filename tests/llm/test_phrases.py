"""Collocations, compared with plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from graphloom.llm.phrases import collocations, unite_shards


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p for p, c in f.items() if c >= least and len(p) > 1}
        inner = {q[i : i + k] for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i : i + k]]}
        rows = []
        for p in frequent - inner:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((score, f[p], " ".join(p), f[p[:k]], f[p[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i, p, a, l, r, totals[lang], s) for i, (s, a, p, l, r) in enumerate(rows[:top], 1)]
    return sorted(out)


def test_phrases_match_plain_counts(spark):
    rng = random.Random(3)
    # Words made up for the test, some with characters that sort before a space.
    words = ["the", "The", "of", "é", "É", "a\x01", "a", "new", "york", "city", "x" * 300] + [f"w{i}" for i in range(40)]
    gaps = [" "] * 8 + ["  ", "\t", ", ", ".", "\n", "\r\n", " - ", "\x0b"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words[: rng.choice((4, 11, 51))]) + rng.choice(gaps) for _ in range(rng.randrange(60))))
            for _ in range(500)]
    rows += [("en", "in new york city hall")] * 40 + [("en", None), (None, None), ("fr", ""), ("en", "the the the the " * 2000)]
    docs = spark.createDataFrame([(l, t, 0, "") for l, t in rows], "lang string, text string, n int, phrase string").repartition(7)
    for least, top in ((5, 10_000), (20, 30)):
        got = sorted(tuple(r) for r in collocations(docs, least, top).collect())
        assert got == expected(rows, least, top)
    assert any(r[2] == "in new york city hall" for r in got)


def test_ranges_without_a_frequent_phrase():
    counts = np.array([2, 1], np.int64).tobytes()
    batch = pa.RecordBatch.from_pydict({"range": [3, 3], "lang": ["en", "en"], "phrases": [b"a\nb c", b"a\nb d"], "counts": [counts] * 2})
    assert [b.to_pylist() for b in unite_shards(5)(iter([batch]))] == [[]]
    assert [b.to_pylist() for b in unite_shards(2)(iter([batch]))] == [[
        {"lang": "en", "phrase": "a", "n": 4}]]  # words count by themselves only, not at the start of a run


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
