"""Find credentials in texts, and link the parts of multipart ones.

Strong formats are reported wherever they stand: assignments to names such as
``password``, access key identifiers and long hexadecimal strings.  Weak parts
(account names, unlabelled random-looking strings, service addresses) are
common in harmless texts.  They count only where the parts that belong
together stand near each other: an identifier, a secret and, if there is one,
an endpoint in the same scope.

Scopes never cross texts, so the interval join runs inside each batch.  Parts
are sorted on one axis and the nearest partner is found by binary search,
which takes the same time per part however many parts a text has.  No shuffle
is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text import blocks

#: Characters between two parts that still belong together.
SCOPE = 400

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

#: Weak parts by role.
IDENTIFIER = re.compile(r"""(?ai:\b(?:access_?key(?:_?id)?|client_?id|account(?:_?id)?|user(?:_?name)?|login))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""")
SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9.-]+(?::[0-9]+)?")

_HEX_BYTE = np.zeros(256, bool)
_HEX_BYTE[[*b"0123456789abcdef"]] = True

Span = tuple[str, int, int]


def base_spans(text: str, long_hex: bool = True) -> list[Span]:
    """Strong formats, leftmost and without overlap within each kind.
    ``long_hex`` is false if the text is known to have no long hex string."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if long_hex:
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def weak_parts(text: str, base: list[Span]) -> list[tuple[int, str, int, int]]:
    """(role, kind, start, end) of all parts of a text that has an identifier:
    0 identifiers, 1 secrets, 2 endpoints.  Strong spans take part as well."""
    parts = [(0, *s) for s in base if s[0] == "access"]
    if ":" in text or "=" in text:
        parts += [(0, "identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    if parts:
        parts += [(1, *s) for s in base if s[0] != "access"]
        parts += [(1, "secret", *m.span()) for m in SECRET.finditer(text)]
        parts += [(2, "endpoint", *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    return parts


def near(start: np.ndarray, end: np.ndarray, others: tuple[np.ndarray, np.ndarray], scope: int) -> np.ndarray:
    """Whether some other interval lies within ``scope`` of each interval,
    measured between the edges that face each other.  Intervals that overlap
    share characters, so they are no partners.  All lie on one axis; ``others``
    need not be sorted."""
    begins, ends = np.sort(others[0]), np.sort(others[1])
    after = np.searchsorted(begins, end) < np.searchsorted(begins, end + scope, side="right")
    before = np.searchsorted(ends, start - scope) < np.searchsorted(ends, start, side="right")
    return after | before


def linked(parts: list[tuple[int, int, str, int, int]], scope: int) -> list[tuple[int, Span]]:
    """(text, span) of the weak parts whose complement is in scope: identifiers
    and secrets near each other, and endpoints near both parts of such a pair.

    ``parts`` holds (text, role, kind, start, end).  Texts are laid out one
    after another with gaps wider than a scope."""
    if not parts:
        return []
    text, role, start, end = (np.array([p[i] for p in parts], np.int64) for i in (0, 1, 3, 4))
    reach = int(end.max()) + 2 * scope + 1
    low, high = start + text * reach, end + text * reach
    identifier, secret = role == 0, role == 1
    counts = np.zeros(len(parts), bool)
    counts[identifier] = near(low[identifier], high[identifier], (low[secret], high[secret]), scope)
    counts[secret] = near(low[secret], high[secret], (low[identifier], high[identifier]), scope)
    endpoint = role == 2
    counts[endpoint] = np.logical_and(*[
        near(low[endpoint], high[endpoint], (low[part & counts], high[part & counts]), scope) for part in (identifier, secret)])
    return [(p[0], p[2:]) for p, yes in zip(parts, counts, strict=True) if yes and p[2] not in BASE_KINDS]


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id and ``found`` (an array of kind, start, end) for every row.

    Positions count code points, the end is exclusive.  Base kinds come first
    in ``BASE_KINDS``; linked weak parts are ``identifier``, ``secret`` and
    ``endpoint``.  Null texts are read as empty."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            column, found = batch.column(1), []
            for row, data, offsets in blocks(column):
                plain = np.flatnonzero(~_HEX_BYTE[data])
                runs = np.diff(np.concatenate([[-1], plain, [len(data)]]))
                ends = np.append(plain, len(data))[runs > 24]
                has_hex = np.zeros(len(offsets) + 1, bool)
                # a run may go on in the next text: all it touches are searched
                for at, length in zip(ends, runs[runs > 24], strict=True):
                    lo, hi = np.searchsorted(offsets, [at - length + 1, at], side="right")
                    has_hex[lo - 1 : hi] = True
                parts = []
                for i in range(len(offsets) - 1):
                    text = column[row + i].as_py() or ""
                    own = base_spans(text, has_hex[i])
                    found.append(own)
                    parts += [(i, *p) for p in weak_parts(text, own)]
                for i, more in linked(parts, scope):
                    found[row + i].append(more)
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scanned, f"doc_id {kind}, found array<struct<kind: string, start: long, end: long>>")


def _line(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: how many spans of each base kind, a digest of the
    base spans by start then kind, and all spans as ``kind:start:end``."""
    order = {k: i for i, k in enumerate((*BASE_KINDS, "identifier", "secret", "endpoint"))}
    number = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), number[s["kind"]].alias("n"), s["end"].alias("end"), s["kind"].alias("kind"))))
    base = F.filter("all", lambda s: s["n"] < len(BASE_KINDS))
    kinds = F.transform("all", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return scan(docs, scope).select("doc_id", ordered.alias("all")).select(
        "doc_id", *counts, F.sha2(_line(base), 256).alias("base_sha256"), _line(F.col("all")).alias("spans"))
