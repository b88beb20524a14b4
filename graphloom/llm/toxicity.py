"""Toxicity scores from a sparse linear model over hashed word features.

Features are single words, the stems they begin with, word pairs and pairs with
one word between, hashed into a fixed table; a text either has a feature or
not.  Stems let inflected and compound words share what was learned.  FTRL-proximal
logistic regression (per-coordinate learning rates, L1 and L2 penalties)
leaves few weights above zero, so the model that every task gets is small.

Training reads a bounded sample of labelled texts.  Shards of it are learned
side by side and their weights averaged.  Scoring is one pass over whole texts
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text import NOT_ALPHANUMERIC, blocks, mix, range_hashes, word_spans

BITS = 20
SIZE = 1 << BITS
#: Most labelled documents learned from; more are sampled by hash.
MOST_LABELLED = 16_000
SHARDS = 2
#: Lengths of the stems, in bytes.
STEMS = (4, 5, 6, 7, 8)
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature number, ascending, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number) of every word, stem, pair and skip-pair."""
    begin, end, starts = word_spans(data, offsets, NOT_ALPHANUMERIC)
    words, *stems = range_hashes(data, begin, end, *[np.minimum(end, begin + k) for k in STEMS])
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    found, owners = [words], [owner]
    for k, stem in zip(STEMS, stems, strict=True):
        longer = end - begin > k
        found.append(~stem[longer])
        owners.append(owner[longer])
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        owners.append(owner[gap:][same])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def learn(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal weights after ``EPOCHS`` passes: (feature, weight) of the
    non-zero ones; feature ``SIZE`` is the unpenalised intercept."""
    z, n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == SIZE, 0.0, L1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in order.permutation(len(texts)):
            at = texts[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    used = np.flatnonzero(n)
    w = weights(used)
    return used[w != 0], w[w != 0]


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Null ids and labels are skipped.  A document labelled more than once
    counts as toxic if most of its labels say so.  Without labels the model
    scores every text 0.5."""
    one = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        (F.avg("toxic") >= 0.5).cast("int").alias("toxic")).persist()
    share = min(1.0, most / max(one.count(), 1))
    # a hash of the id as text picks the sample, so that reruns agree
    picked = one.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("shard")), F.lit(SHARDS)).cast("int").alias("shard"), "text", "toxic")

    def shard(frame: pd.DataFrame) -> pd.DataFrame:
        texts = []
        for _, data, offsets in blocks(pa.array(frame["text"], pa.large_string(), from_pandas=True)):
            owner, feature = features(data, offsets)
            once = np.unique(owner * SIZE + feature)
            parts = np.split(once % SIZE, np.searchsorted(once, np.arange(1, len(offsets) - 1) * SIZE))
            texts += [np.append(p, SIZE) for p in parts]
        feature, weight = learn(texts, frame["toxic"].to_numpy())
        return pd.DataFrame({"feature": feature, "weight": weight, "texts": len(texts)})

    learned = sample.groupBy("shard").applyInPandas(shard, "feature long, weight double, texts long")
    model = learned.groupBy("feature").agg(F.sum(F.col("weight") * F.col("texts")).alias("w"), F.max("texts").alias("most"),
                                           F.sum("texts").alias("texts")).toPandas().sort_values("feature")
    one.unpersist()
    if model.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    weight = model["w"].to_numpy() / model["texts"].max()  # the intercept is in every shard
    own = model["feature"].to_numpy() < SIZE
    return ToxicityModel(model["feature"].to_numpy()[own], weight[own], float(weight[~own].sum()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1) for every row of ``docs``, from its whole
    text.  Null and empty texts get the score of the intercept alone."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SIZE, np.float32)
        table[model.features] = model.weights
        for batch in batches:
            sums = np.full(batch.num_rows, model.intercept)
            for row, data, offsets in blocks(batch.column(1)):
                owner, feature = features(data, offsets)
                hit = table[feature] != 0
                once = np.unique(owner[hit] * SIZE + feature[hit])
                sums[row : row + len(offsets) - 1] += np.bincount(once // SIZE, table[once % SIZE], len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scored, f"doc_id {kind}, score double")


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from learning (null keys do not)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Learn from all folds but one, then score all ``docs``.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    model = train(docs, labels.where(~held_out("doc_id", folds, fold)))
    return score(docs, model).select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
