"""Approximate nearest neighbours by cross-polytope hashing.

A hash function turns a unit vector by a fast pseudo-rotation (random signs and
a Hadamard transform, three times) and names the axis it then lies closest to,
with its sign.  Near vectors often get the same name.  Several such tables are
kept; a query looks up its likeliest names in each, and all candidates found
there are scored exactly on the original vectors.

A vector's hash depends on its direction only.  Vectors are kept in bands of
similar length, from the median upwards, and a query looks into every band.
The longer its vectors, the more names it tries, because a long vector can
have a high product at a wide angle.  The longest are all compared.

Every vector is indexed.  Large buckets are cut into chunks that are searched
side by side, so a very common vector does not fill one task.  A query that
found fewer neighbours than asked for is compared with everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.vectors import matrix, ranked, usable_vectors
from graphloom.session import checkpoint_root

TABLES = 8
PROBES = 16
CHUNK = 20_000
#: Most queries that are compared with a whole chunk in one task.
QUERIES = 50_000
#: Longest to shortest vector of a band.
BAND = 1.25
NEIGHBOURS = 20


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-rotation of the rows of ``x``, whose width is a power of two."""
    n = x.shape[1]
    for flip in signs:
        x = x * flip
        half = 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
            half *= 2
        x = x / np.sqrt(n)
    return x


def hash_names(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row after the table's rotation."""
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, x.shape[1]))
    turned = rotate(x, signs)
    both = np.concatenate([-turned, turned], 1)
    if probes == 1:
        return both.argmin(1)[:, None]
    return np.argsort(both, 1, kind="stable")[:, :probes]


def bands(width: int, tables: int, probes: int) -> list[int]:
    """Names looked up per table in each band of lengths.

    Longer vectors reach high products at wider angles, so each band takes
    twice the names of the one before.  The list ends where the look-ups would
    read more than the whole band."""
    found = []
    while tables * probes <= 2 * width:
        found.append(probes)
        probes *= 2
    return found


def buckets(x: np.ndarray, ids: np.ndarray, typical: float, width: int, tables: int, probes: list[int], groups: int,
            query: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of ``x``, their buckets).  Vectors beyond the last band of
    ``probes`` are in negative buckets, one for each of ``groups`` of queries."""
    size = np.linalg.norm(x, axis=1)
    band = np.clip(np.floor(np.log(size / typical) / np.log(BAND)), 0, len(probes)).astype(int)
    every = np.arange(len(x))
    if query:
        yield every, -1 - ids % groups
    else:
        rows = every[band == len(probes)]
        yield np.repeat(rows, groups), np.tile(-1 - np.arange(groups), len(rows))
    unit = np.zeros((len(x), width))
    unit[:, : x.shape[1]] = x / size[:, None]
    for table in range(tables if probes else 0):
        names = hash_names(unit, table, probes[-1] if query else 1)
        for number, most in enumerate(probes):
            rows = every if query else every[band == number]
            some = names[rows, :most]
            yield np.repeat(rows, some.shape[1]), ((number * tables + table) * 2 * width + some).ravel()


def best_in_bucket(queries: np.ndarray, query_ids: np.ndarray, members: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """(query id, vector ids, scores) of the ``k`` ids with the largest inner products."""
    order = np.argsort(ids, kind="stable")
    members, ids = members[order], ids[order]
    firsts = np.unique(ids, return_index=True)[1]
    repeated = len(firsts) < len(ids)
    found = []
    for first in range(0, len(queries), 256):
        some = queries[first : first + 256]
        rough = some @ members.T
        rough[query_ids[first : first + 256, None] == ids[None, :]] = -np.inf
        best = np.maximum.reduceat(rough, firsts, 1) if repeated else rough
        floor = np.partition(best, -k, 1)[:, -k] if len(firsts) > k else np.full(len(some), -np.inf)
        margin = 1e-9 * (1 + np.abs(np.where(np.isfinite(floor), floor, 0)))
        for i, query in enumerate(some):
            near = np.flatnonzero((rough[i] >= floor[i] - margin[i]) & (rough[i] > -np.inf))
            scores = (members[near] * query).sum(1)  # equal vectors get equal scores
            order = np.lexsort((ids[near], -scores))
            if repeated:
                order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])]
            order = order[:k]
            found.append((np.full(len(order), query_ids[first + i]), ids[near][order], scores[order]))
    return found


def _look_up(vectors: DataFrame, queries: DataFrame, typical: float, width: int, tables: int, probes: list[int], k: int) -> DataFrame:
    """(query_id, vec_id, score) of the best in every bucket that is probed."""
    groups = 1 + queries.count() // QUERIES

    def named(rows: DataFrame, query: bool) -> DataFrame:
        def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # ids of queries have a common divisor, their mixed bits do not
                mixed = (batch.column(0).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                for at, bucket in buckets(matrix(batch.column(1)), mixed, typical, width, tables, probes, groups, query):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.astype(np.int32)), *[c.take(pa.array(at)) for c in batch.columns]], ["bucket", "id", "vector"])

        return rows.mapInArrow(names, "bucket int, id long, vector binary")

    members = named(vectors, False)
    # one row per bucket: at most two per band, table and axis
    parts = F.broadcast(members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("parts")).checkpoint())
    dealt = members.join(parts, "bucket").select(
        "bucket", "id", "vector", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("chunk"), F.lit(False).alias("query"))
    asked = named(queries, True).join(parts, "bucket").select(
        "bucket", "id", "vector", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("chunk"), F.lit(True).alias("query"))

    def search(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        ids, x = table["id"].to_numpy(), matrix(table["vector"])
        found = best_in_bucket(x[query], ids[query], x[~query], ids[~query], k) if query.any() and not query.all() else []
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return dealt.unionByName(asked).groupBy("bucket", "chunk").applyInArrow(search, "query_id long, vec_id long, score double")


def nearest(table: DataFrame, every: int = 20, k: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found.

    Queries are the rows whose key is divisible by ``every``, candidates all
    rows but the query's own.  Vectors must have one length; unusable and zero
    vectors take no part.  A repeated key is one vector id: its best row counts."""
    checkpoint_root(table.sparkSession)
    vectors = usable_vectors(table, key, vector)

    def with_norm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norm = np.linalg.norm(matrix(batch.column(1)), axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm)], ["id", "vector", "norm"])

    measured = vectors.mapInArrow(with_norm, "id long, vector binary, norm double").where("norm > 0").checkpoint()
    typical, size, n = measured.agg(F.percentile_approx("norm", 0.5), F.max(F.length("vector")), F.count_distinct("id")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return table.sparkSession.createDataFrame([], schema)
    width = 1 << int(np.ceil(np.log2(size // 8)))
    vectors = measured.select("id", "vector")
    queries = vectors.where(F.col("id") % every == 0)
    found = ranked(_look_up(vectors, queries, typical, width, tables, bands(width, tables, probes), k), k, "double").checkpoint()
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti")
    if short.isEmpty():
        return found
    rest = ranked(_look_up(vectors, short, typical, width, tables, [], k), k, "double")
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
