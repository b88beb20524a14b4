"""Language identification in two steps: the family first, then the language.

Families are easy to tell apart, related languages are not.  One-versus-one
linear support vector machines choose the family, and others, trained only on
the family's own languages, choose among those.  Features are shares of hashed
byte pairs and triples, so a text's score is a mean over its letters: whole
texts of any length are scored in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.columns import shielded
from graphloom.llm.text import blocks, group_sums

UNDETERMINED = "und"
#: Languages by family, as ISO 639-1 codes; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}
SIZE = 1 << 13
#: Most documents learned from per language; more are sampled by hash.
MOST_PER_LANGUAGE = 300
STEPS = 200
PENALTY = 1e-3
SCALE = 30.0

_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Names by step, and a weight row for each pair of them.

    ``groups`` lists (names, pairs, first weight row): the families first,
    then the languages of each family with more than one."""

    families: dict[str, tuple[str, ...]]
    groups: dict[str, tuple[tuple[str, ...], int]]
    weights: np.ndarray
    intercepts: np.ndarray


def gram_numbers(data: np.ndarray) -> np.ndarray:
    """Feature numbers of the byte pair and triple that start at each byte.
    Runs of other characters count as one edge of a word."""
    b = _LETTER[data]
    one, two, three = b, np.append(b[1:], 0), np.append(b[2:], [0, 0])[: len(b)]
    pairs = (one * 2654435761 + two * 40503) >> 7
    triples = (one * 2246822519 + two * 3266489917 + three * 668265263 + 7) >> 9
    return np.concatenate([pairs, triples]).astype(np.uint32) & np.uint32(SIZE - 1)


def _shares(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.bincount(gram_numbers(data), minlength=SIZE).astype(np.float32) * SCALE / max(2 * len(data), 1)


def support_vector_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, intercept last, of the squared-hinge linear machine for labels
    -1 and 1 (accelerated gradient descent); both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (share * (x @ v))
        v /= np.linalg.norm(v)
    rate = np.float32(1 / (2 * np.linalg.norm(x.T @ (share * (x @ v))) * 1.1 + PENALTY))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(STEPS):
        miss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (np.float32(PENALTY) * ahead - 2 * x.T @ (share * miss * y))
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w


def train(docs: DataFrame, most: int = MOST_PER_LANGUAGE, families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows with a null in either, or whose
    language is undetermined, are skipped."""
    known = docs.select("text", "lang").where(F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    own = {lang: next((f for f, some in families.items() if lang in some), lang) for lang in sorted(counts)}
    groups: dict[str, tuple[str, ...]] = {"": tuple(sorted(set(own.values())))}
    groups |= {f: tuple(x for x in own if own[x] == f) for f in groups[""]}
    rows, pairs = {}, []
    for group, names in groups.items():
        rows[group] = (names, len(pairs))
        pairs += [(group, a, b) for a, b in combinations(names, 2)]
    if not pairs:
        return LanguageModel({f: groups[f] for f in groups[""]}, rows, np.zeros((0, SIZE), np.float32), np.zeros(0))
    # each document teaches the machines that tell its family, or its language, from another
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, most / n))])
    tasks = F.create_map(*[v for lang in own for v in (F.lit(lang), F.array(*[
        F.struct(F.lit(i).alias("machine"), F.lit(-1 if name == a else 1).alias("side"))
        for i, (group, a, b) in enumerate(pairs) for name in [lang if group else own[lang]] if name in (a, b) and group in ("", own[lang])]))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    taught = sample.select("text", F.explode(tasks[F.col("lang")]).alias("t")).select("text", "t.machine", "t.side")

    def machine(frame: pd.DataFrame) -> pd.DataFrame:
        w = support_vector_machine(np.stack([_shares(t) for t in frame["text"]]), frame["side"].to_numpy())
        return pd.DataFrame({"machine": [frame["machine"].iloc[0]], "weights": [w.astype(np.float32).tobytes()]})

    learned = {r["machine"]: np.frombuffer(r["weights"], np.float32)
               for r in taught.groupBy("machine").applyInPandas(machine, "machine int, weights binary").collect()}
    table = np.stack([learned.get(i, np.zeros(SIZE + 1, np.float32)) for i in range(len(pairs))])
    return LanguageModel({f: groups[f] for f in groups[""]}, rows, table[:, :-1].copy(), table[:, -1].astype(float))


def _choose(model: LanguageModel, group: str, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the name that wins most pairs, and its probability."""
    names, first = model.groups[group]
    votes = np.zeros((len(margins), len(names)))
    worst = np.ones((len(margins), len(names)))
    for i, (a, b) in enumerate(combinations(range(len(names)), 2)):
        p = 1 / (1 + np.exp(-np.clip(2 * margins[:, first + i], -35, 35)))
        votes[:, a] += (p < 0.5) + 0.01 * (1 - p)
        votes[:, b] += (p >= 0.5) + 0.01 * p
        worst[:, a] = np.minimum(worst[:, a], 1 - p)
        worst[:, b] = np.minimum(worst[:, b], p)
    best = votes.argmax(1) if len(names) else np.zeros(len(margins), int)
    return best, worst[np.arange(len(margins)), best]


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and text's ``lang_pred`` and ``score`` (0 to 1) for every row.

    Texts that are null or hold no letter are ``und`` with score 0.  If the
    model knows no language, that of all others is null."""
    columns = list(dict.fromkeys([*keep, "text"]))  # the text goes to Python once

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.concatenate([model.weights, np.zeros((0, SIZE), np.float32)])
        names = list(model.groups[""][0])
        for batch in batches:
            texts = batch.column(columns.index("text"))
            found, scores = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            for row, data, offsets in blocks(texts):
                n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
                grams = gram_numbers(data)
                margins = np.stack([(group_sums(w[grams[: len(data)]], offsets) + group_sums(w[grams[len(data) :]], offsets))
                                    * SCALE / (2 * size) for w in table], 1) + model.intercepts if len(table) else np.zeros((n, 0))
                plain = group_sums((_LETTER[data] > 0) & (data < 128), offsets) > 0
                letters = np.array([p or any(map(str.isalpha, texts[row + i].as_py() or "")) for i, p in enumerate(plain)], bool)
                if not names:
                    found[row + np.flatnonzero(letters)] = None
                    continue
                family, sure = _choose(model, "", margins)
                for f, name in enumerate(names):
                    at = np.flatnonzero((family == f) & letters)
                    best, p = _choose(model, name, margins[at])
                    found[row + at] = np.array(model.groups[name][0], object)[best]
                    scores[row + at] = sure[at] * p
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(found, pa.string()), pa.array(scores)],
                                             [*keep, "lang_pred", "score"])

    kept = docs.select(*keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + ["lang_pred string", "score double"])
    return docs.select(*columns).mapInArrow(scored, schema)


def reject_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts that are null or hold no letter; a null ``lang`` is
    filled in if the model knows any language.  Columns stay as they are."""

    def known(some: DataFrame) -> DataFrame:
        found = identify(some, model, tuple(some.columns)).where(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
        return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*some.columns)

    return shielded(docs, ("text", "lang"), known)
