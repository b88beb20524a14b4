"""Exact search for the largest inner products, by ball trees.

Vectors are dealt into shards, and each shard builds a ball tree.  For a query
q, no vector in a ball of centre c and radius r scores above q.c + |q| r.  Leaves
are visited from the highest bound down, and those whose bound is below the
query's k-th best score so far are skipped.

The first shard is searched alone.  Its k-th scores go to all other shards
with the queries, which then skip from the start what cannot enter the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.vectors import matrix, ranked, usable_vectors
from graphloom.session import checkpoint_root

SHARD = 16_384
QUERY_BLOCK = 16_384
LEAF = 128
GRID = 256


def ball_leaves(x: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of each leaf of a ball tree: a ball is split half and half along
    the line from its farthest vector to the one farthest from that."""
    done, open_balls = [], [np.arange(len(x))]
    while open_balls:
        rows = open_balls.pop()
        if len(rows) <= leaf:
            done.append(rows)
            continue
        own = x[rows]
        one = own[((own - own.mean(0)) ** 2).sum(1).argmax()]
        two = own[((own - one) ** 2).sum(1).argmax()]
        order = np.argsort(own @ (two - one), kind="stable")
        open_balls += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def search_shard(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(vector ids, scores) of each query's ``k`` best ids, best first; -inf fills up.
    Scores below ``floor`` are of no interest."""
    exact = len(x) == 0 or np.abs(x).max() * np.abs(queries).max() * x.shape[1] < 2**53
    repeated = len(np.unique(ids)) < len(ids)
    leaves = ball_leaves(x)
    centres = np.stack([x[rows].mean(0) for rows in leaves])
    radii = np.array([np.sqrt(((x[rows] - c) ** 2).sum(1).max()) for rows, c in zip(leaves, centres, strict=True)])
    bounds = queries @ centres.T + np.linalg.norm(queries, axis=1)[:, None] * radii
    bounds += 1e-9 * (1 + np.abs(bounds))
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    order = np.argsort(-bounds, 1)
    for step in range(len(leaves)):
        turn = order[:, step]
        kth = np.maximum(best[:, -1], floor)
        live = np.flatnonzero(bounds[np.arange(len(queries)), turn] >= kth)
        if not len(live):
            break  # later leaves have lower bounds
        live = live[np.argsort(turn[live], kind="stable")]
        for some in np.split(live, np.flatnonzero(np.diff(turn[live])) + 1):
            rows = leaves[turn[some[0]]]
            if exact:
                scores = queries[some] @ x[rows].T
            else:  # too large for doubles
                scores = (queries[some].astype(np.int64) @ x[rows].T.astype(np.int64)).astype(np.float64)
            scores[query_ids[some][:, None] == ids[rows][None, :]] = -np.inf
            every = np.concatenate([best[some], scores], 1)
            names = np.concatenate([best_ids[some], np.broadcast_to(ids[rows], scores.shape)], 1)
            if repeated:  # only the best row of an id stays
                order_ids = np.lexsort((-every, names), axis=1)
                by_id = np.take_along_axis(names, order_ids, 1)
                row, at = np.nonzero(by_id[:, 1:] == by_id[:, :-1])
                every[row, order_ids[row, at + 1]] = -np.inf
            top = np.lexsort((names, -every), axis=1)[:, :k]
            best[some] = np.take_along_axis(every, top, 1)
            best_ids[some] = np.take_along_axis(names, top, 1)
    return best_ids, best


def _search(vectors: DataFrame, queries: DataFrame, shards: range, blocks: int, k: int) -> DataFrame:
    """Best of each query in each shard, as (query_id, vec_id, score)."""
    one = vectors.where(F.col("shard").between(shards.start, shards.stop - 1)).select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector", F.lit(None).cast("double").alias("floor"))
    two = queries.select(F.explode(F.sequence(F.lit(shards.start), F.lit(shards.stop - 1))).alias("shard"), "block", "id", "vector", "floor")

    def search(table: pa.Table) -> pa.Table:
        asked = table["floor"].is_valid().to_numpy(zero_copy_only=False)
        ids, x = table["id"].to_numpy(), matrix(table["vector"])
        if not asked.any() or asked.all():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        floor = table["floor"].to_numpy()[asked]
        names, scores = search_shard(x[~asked], ids[~asked], x[asked], ids[asked], floor, k)
        good = (scores > -np.inf) & (scores >= floor[:, None])
        return pa.table({"query_id": np.repeat(ids[asked], k)[good.ravel()], "vec_id": names[good], "score": scores[good]})

    return one.unionByName(two).groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")


def top_inner_products(table: DataFrame, every: int = 50, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products.

    Components are first put on the grid ``floor(256 * x)``.  Queries are the
    rows whose key is divisible by ``every``, candidates all rows but the
    query's own.  Unusable vectors take no part, zero vectors do.  A repeated
    key is one vector id: its best row counts."""
    checkpoint_root(table.sparkSession)
    grid = F.transform(F.col(vector).cast("array<double>"), lambda v: F.when(F.abs(v) < float("inf"), F.floor(v * GRID).cast("double")).otherwise(v))
    vectors = usable_vectors(table.select(key, grid.alias("_v")), key, "_v")
    n = table.count()
    shards = max(1, -(-n // SHARD))
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(shards)).cast("int")).checkpoint()
    queries = vectors.where(F.col("id") % every == 0).drop("shard")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    first = _search(vectors, queries.withColumn("floor", F.lit(float("-inf"))), range(1), blocks, k).checkpoint()
    if shards > 1:
        floors = ranked(first, k, "double").groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
        known = queries.join(floors.select(F.col("query_id").alias("id"), "low"), "id", "left").withColumn(
            "floor", F.coalesce("low", F.lit(float("-inf"))))
        first = first.unionByName(_search(vectors, known, range(1, shards), blocks, k))
    return ranked(first, k, "long")
