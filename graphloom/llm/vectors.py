"""Shared steps of the vector searches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) with the components as doubles in bytes.  Rows whose key or
    vector is null, or whose vector is empty or has a null, infinite or NaN
    component, are left out."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    clean = table.select(F.col(key).cast("long").alias("id"), values.alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0) & ~bad)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            flat, at = np.asarray(column.flatten(), np.float64), np.asarray(column.offsets)
            at = at - at[0]
            rows = [flat[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["id", "vector"])

    return clean.mapInArrow(packed, "id long, vector binary")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1) if rows else np.zeros((0, 1))


def ranked(found: DataFrame, k: int, kind: str) -> DataFrame:
    """The ``k`` best vec_ids of (query_id, vec_id, score) per query with their
    rank from 1: highest score first, ties to the smaller vec_id.  A vec_id
    that occurs again counts once, with its best score."""
    pairs = found.groupBy("query_id").agg(F.collect_set(F.struct((-F.col("score")).alias("less"), "vec_id")).alias("all"))
    pairs = pairs.select("query_id", F.array_sort("all").alias("all")).withColumn("ids", F.col("all.vec_id"))
    best = pairs.select("query_id", "all", "ids", F.posexplode(F.slice(F.array_distinct("ids"), 1, k)).alias("at", "vec_id"))
    less = F.element_at("all", F.array_position("ids", F.col("vec_id")).cast("int"))["less"]
    return best.select("query_id", (F.col("at") + 1).alias("rank"), "vec_id", (-less).cast(kind).alias("score"))
