"""Exact copies of texts, found by counting quotient filters.

A counting quotient filter keeps fingerprints in order: the leading bits (the
quotient) by position, the others (the remainder) as numbers, and a count for
those that occur more than once.  Every partition builds filters of its own,
cut by the first bits of the fingerprint.  Filters of one cut are merged by
their sorted contents, so nothing is lost and no task sees more than its cut.

Only texts whose fingerprint counts more than one are read again and compared
byte by byte.  All other rows move as ids and digests, never as texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.joins import lookup_join
from graphloom.session import checkpoint_root

#: Fingerprints that a merged filter holds on average, as a power of two.
CUT_BITS = 18
#: Bits beyond those that number the rows: 2 ** -30 of all unique texts are compared in vain.
SPARE_BITS = 30
#: A text that fills more than this share of all rows is joined without a shuffle.
HOT_SHARE = 0.001
#: Most repeated fingerprints that every task may hold (16 bytes each).
BROADCAST_PRINTS = 1_000_000

_FILTER = "cut long, bits int, size int, runs binary, remainders binary, repeated binary, counts binary"


def normalised(text: str) -> Column:
    """The text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def pack_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """Sorted distinct keys of ``bits`` bits and their counts as a filter.

    ``runs`` says in unary how many keys share each quotient."""
    quotient_bits = min(max(len(keys).bit_length() - 1, 0), bits)
    shift = np.uint64(bits - quotient_bits)
    per_quotient = np.bincount((keys >> shift).astype(np.int64), minlength=1 << quotient_bits)
    runs = np.ones(len(keys) + len(per_quotient), bool)
    runs[np.cumsum(per_quotient) + np.arange(len(per_quotient))] = False
    remainders = keys & ((np.uint64(1) << shift) - np.uint64(1))
    if shift <= 32:
        remainders = remainders.astype(np.uint32)
    repeated = counts > 1
    return (len(keys), np.packbits(runs).tobytes(), remainders.tobytes(), np.packbits(repeated).tobytes(),
            counts[repeated].astype(np.int64).tobytes())


def unpack_filter(bits: int, size: int, runs: bytes, remainders: bytes, repeated: bytes,
                  counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that :func:`pack_filter` stored."""
    quotient_bits = min(max(size.bit_length() - 1, 0), bits)
    shift = bits - quotient_bits
    flags = np.unpackbits(np.frombuffer(runs, np.uint8), count=size + (1 << quotient_bits)).astype(bool)
    quotients = np.cumsum(~flags)[flags].astype(np.uint64)
    low = np.frombuffer(remainders, np.uint32 if shift <= 32 else np.uint64).astype(np.uint64)
    totals = np.ones(size, np.int64)
    totals[np.unpackbits(np.frombuffer(repeated, np.uint8), count=size).astype(bool)] = np.frombuffer(counts, np.int64)
    return (quotients << np.uint64(shift)) | low, totals


def merge_sorted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several sorted lists, in order, with summed counts."""
    together = np.concatenate(keys)
    order = np.argsort(together, kind="stable")
    together, totals = together[order], np.concatenate(counts)[order]
    first = np.flatnonzero(np.r_[True, together[1:] != together[:-1]])
    return together[first], np.add.reduceat(totals, first)


def repeated_fingerprints(prints: DataFrame, bits: int, cut_bits: int) -> DataFrame:
    """(fingerprint, copies) of the fingerprints of ``bits`` bits that occur
    more than once in the one column of ``prints``."""
    inner = bits - cut_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(batch.column(0).to_numpy().astype(np.uint64), return_counts=True)
            cuts = (keys >> np.uint64(inner)).astype(np.int64)
            starts = np.flatnonzero(np.r_[True, cuts[1:] != cuts[:-1]]) if len(keys) else []
            rows = []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                inside = keys[start:end] & np.uint64((1 << inner) - 1)
                rows.append((int(cuts[start]), inner, *pack_filter(inside, counts[start:end], inner)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4))],
                    names=["cut", "bits", "size", "runs", "remainders", "repeated", "counts"])

    def merge(filters: pa.Table) -> pa.Table:
        columns = filters.to_pydict()
        cut = columns.pop("cut")[0]
        keys, counts = merge_sorted(*zip(*[unpack_filter(*f) for f in zip(*columns.values())]))
        often = counts > 1
        found = keys[often] | np.uint64(cut << inner)
        return pa.table({"fingerprint": found.astype(np.int64), "copies": counts[often]})

    return prints.mapInArrow(build, _FILTER).groupBy("cut").applyInArrow(merge, "fingerprint long, copies long")


def texts_to_compare(texts: DataFrame, suspects: DataFrame, hot: list) -> DataFrame:
    """Rows of ``texts`` whose fingerprint is one of the distinct ``suspects``.

    Texts stay where they are read, unless there are very many suspects."""
    n = suspects.count()
    if n <= BROADCAST_PRINTS:
        return texts.join(F.broadcast(suspects), "fingerprint")
    return lookup_join(texts, "fingerprint", suspects, n, hot=hot)


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are identical once runs of white space are one
    space; a null text is empty.  Of equal texts the row with the smallest id
    is kept, a null id comes last, and of rows with the same id one is kept.
    ``keep_id`` is the kept row's id.  Other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), normalised(text).alias("text"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    n = rows.count()
    bits = min(n.bit_length() + SPARE_BITS, 63)
    fingerprint = F.shiftrightunsigned("hash", 64 - bits).alias("fingerprint")
    suspects = repeated_fingerprints(rows.select(fingerprint), bits, max(n.bit_length() - CUT_BITS, 0)).checkpoint()

    def frequent(groups: DataFrame, key: str) -> list:
        return [r[0] for r in groups.where(F.col("copies") > max(HOT_SHARE * n, 1)).select(key).collect()]

    texts = docs.select(F.shiftrightunsigned(F.xxhash64("text"), 64 - bits).alias("fingerprint"), "text")
    compared = texts_to_compare(texts, suspects.select("fingerprint"), frequent(suspects, "fingerprint"))
    equal = compared.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(
        F.sha2("text", 256).alias("text_sha256"), "copies").checkpoint()
    n_equal, hot = equal.count(), frequent(equal, "text_sha256")

    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    keepers = lookup_join(rows, "text_sha256", equal, n_equal, hot=hot).groupBy("text_sha256").agg(
        first.alias("first"), F.first("copies").alias("copies")).select(
        "text_sha256", "copies", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"))
    marked = lookup_join(rows, "text_sha256", keepers, n_equal, how="left", hot=hot)
    alone = F.col("copies").isNull()
    return marked.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first_row"))).alias("kept"),
        "text_sha256")
