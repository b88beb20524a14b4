"""Find and redact personal data with DataFrame functions only.

E-mail addresses, IP addresses, payment cards and phone numbers in standard
form are found by pattern and checked by range, check digit or length.  Other
spellings are harder.  Generators propose every digit group and every spelt-out
address; boosted trees weigh their format and the words before them; a
threshold that reaches the wanted precision on held-out texts selects.

A candidate is described by a few small classes.  All their combinations make
a fixed table, which the trees score once.  Applying the model is then a
look-up inside one pass over the texts, with no shuffle and no Python on the
executors.

The patterns are written so that the time is in proportion to the text.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from math import prod

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.columns import shielded

log = logging.getLogger(__name__)

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": f"(?:\\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}",
    "card": "[0-9](?:[\\x20-]?[0-9])++",
    "phone": "\\+[0-9][\\x20().0-9-]+[0-9]",
}
#: A text without this has no span of the kind; much faster than the pattern.
HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9](?:[\\x20-]?[0-9]){15}", "phone": "\\+[0-9]"}

#: High-recall proposals beyond the standard forms.
CANDIDATES = {
    "number": "(?<![A-Za-z0-9+(.-])[+(]?[0-9][\\x20()./0-9-]{5,40}[0-9](?![A-Za-z0-9])",
    "address": "(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\\x20?[\\[({]at[\\])}]\\x20?[A-Za-z0-9-]{1,63}"
               "(?:\\x20?[\\[({]dot[\\])}]\\x20?[A-Za-z0-9-]{1,63}|\\.[A-Za-z0-9-]{1,63}){1,4}",
}
CANDIDATE_HINTS = {"number": "[0-9][\\x20()./0-9-]{5}", "address": "[\\[({]at[\\])}]"}
CONTEXT = 24
CONTACT = "(?i)(?:phone|tel|call|mobile|cell|fax|contact|mail|write|card|visa|account|ssn|passport)[^\\n]{0,12}$"
TECHNICAL = "(?i)(?:version|order|invoice|date|page|isbn|sku|item|line|no\\.|number|#|\\$|€)[^\\n]{0,6}$"

#: Frequent ends of host names, which tell a spelt-out address from other bracketed words.
SUFFIX = "(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|pl|ru|cn|jp|in|br|ca|au)$"

#: Sizes of the classes that describe a candidate, see ``_cell``.
CLASSES = {"generator": 2, "digits": 7, "plus": 2, "groups": 4, "check": 3, "context": 3, "dots": 2, "suffix": 3}
CELLS = prod(CLASSES.values())
PRECISION = 0.95


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often the body
    uses it.  The optimizer can't undo this, as it can with a column."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, step: Callable[[Column, Column], Column], width: int = 256) -> Column:
    """Running results of ``step`` from 0 over an array of longs, each with its
    own value included.  Work goes in blocks, so that long arrays are not
    copied once per element."""
    zero = F.lit(0).cast("long")

    def grow(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(step(F.element_at(done, -1), value)))

    def in_blocks(all_values: Column) -> Column:
        last = F.floor((F.size(all_values) - 1) / width).cast("int")
        blocks = F.when(F.size(all_values) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

        def block(b: Column) -> Column:
            return F.slice(all_values, b * width + 1, F.lit(width))

        totals = F.transform(blocks, lambda b: F.aggregate(block(b), zero, step))
        return let(F.aggregate(totals, F.array(zero), grow), lambda before: F.flatten(F.transform(blocks, lambda b: F.slice(
            F.aggregate(block(b), F.array(F.element_at(before, b + 1)), grow), F.lit(2), F.lit(width)))))

    return let(values, in_blocks)


def _plus(a: Column, b: Column) -> Column:
    return a + b


def _higher(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


#: A place in a text: its code points in the lower half, its UTF-8 bytes in the upper.
BYTES = 1 << 32


def _extent(text: Column) -> Column:
    return F.octet_length(text).cast("long") * BYTES + F.length(text)


def _characters(place: Column) -> Column:
    return place.bitwiseAND(F.lit(BYTES - 1))


def _bytes(place: Column) -> Column:
    return F.shiftright(place, 32)


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Array of (start, end, first, last, hit, before) of a pattern's matches,
    leftmost and without overlap.  ``start`` and ``end`` count code points from
    0, ``first`` and ``last`` bytes, ends are exclusive; ``before`` is what
    precedes the match, back to the last one at most."""

    def placed(hits: Column) -> Column:
        return let(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), lambda gaps: located(hits, gaps))

    def located(hits: Column, gaps: Column) -> Column:
        ends = running(F.zip_with(hits, gaps, lambda h, g: _extent(h) + _extent(g)), _plus)
        spans = F.zip_with(hits, ends, lambda h, end: F.struct(
            _characters(end - _extent(h)).alias("start"), _characters(end).alias("end"),
            _bytes(end - _extent(h)).alias("first"), _bytes(end).alias("last"), h.alias("hit")))
        return F.zip_with(spans, gaps, lambda s, g: F.struct(
            *[s[f].alias(f) for f in ("start", "end", "first", "last", "hit")], F.right(g, F.lit(CONTEXT)).alias("before")))

    return F.when(text.rlike(hint), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,first:bigint,last:bigint,hit:string,before:string>>"))


def digits_of(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _is_ip(hit: Column) -> Column:
    return hit.rlike("^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\\.|$)){4}$")


def _is_card(hit: Column) -> Column:
    return F.length(digits_of(hit)).between(16, 19) & luhn(digits_of(hit))


def _is_phone(hit: Column) -> Column:
    return F.length(digits_of(hit)).between(8, 15)


CHECKS: dict[str, Callable[[Column], Column]] = {"email": F.isnotnull, "ip": _is_ip, "card": _is_card, "phone": _is_phone}


def standard_spans(text: Column, kind: str) -> Column:
    """Matches of one of ``KINDS`` that pass its check; failing ones are dropped."""
    check = CHECKS[kind]
    return F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda m: check(m["hit"]))


def _cell(generator: int, m: Column) -> Column:
    """Number of the combination of classes that describes a candidate."""
    digits, hit, before = F.length(digits_of(m["hit"])), m["hit"], m["before"]
    groups = F.size(F.split(hit, "[^0-9]+")) - 1
    classes = [
        F.lit(generator),
        F.when(digits < 7, 0).when(digits < 10, 1).when(digits < 13, 2).when(digits < 16, 3).when(digits == 16, 4).when(digits < 20, 5).otherwise(6),
        hit.startswith("+").cast("int"),
        F.lit(0) if generator else F.when(groups < 1, 0).when(groups < 3, 1).when(groups < 5, 2).otherwise(3),
        F.when(~digits.between(16, 19), 0).when(luhn(digits_of(hit)), 1).otherwise(2),
        F.when(before.rlike(CONTACT), 1).when(before.rlike(TECHNICAL), 2).otherwise(0),
        hit.rlike("[0-9]\\.[0-9]").cast("int"),
        F.when(hit.rlike(SUFFIX), 1).otherwise(2) if generator else F.lit(0),
    ]
    code = F.lit(0)
    for size, value in zip(CLASSES.values(), classes, strict=True):
        code = code * size + value
    return code.cast("int")


def candidates(text: Column) -> Column:
    """Array of (start, end, first, last, kind, cell) of everything the generators propose."""

    def described(number: int, kind: str) -> Column:
        return F.transform(matches(text, CANDIDATES[kind], CANDIDATE_HINTS[kind]), lambda m: F.struct(
            *[m[f].alias(f) for f in ("start", "end", "first", "last")], F.lit(kind).alias("kind"), _cell(number, m).alias("cell")))

    return F.concat(*[described(i, kind) for i, kind in enumerate(CANDIDATES)])


def without_overlap(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that share no character with one of ``others``.

    Both are put in one order, ``others`` by start and ``spans`` by end.  Then
    a span is free if no other one before it in that order ends after its start."""
    blocking = F.transform(others, lambda o: F.struct(
        o["start"].alias("at"), F.lit(1).alias("turn"), o["end"].alias("end"), F.lit(-1).alias("number")))
    asking = F.transform(spans, lambda s, i: F.struct(
        s["end"].alias("at"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("end"), i.alias("number")))

    def free(events: Column) -> Column:
        taken = running(F.transform(events, lambda e: e["end"]), _higher)
        until = F.filter(F.zip_with(events, taken, lambda e, t: F.struct(e["number"].alias("number"), t.alias("taken"))),
                         lambda e: e["number"] >= 0)
        return F.filter(F.zip_with(spans, F.array_sort(until), lambda s, u: F.struct(s.alias("span"), u["taken"].alias("taken"))),
                        lambda x: x["taken"] <= x["span"]["start"])

    return F.when(F.size(spans) == 0, spans).otherwise(
        F.transform(let(F.array_sort(F.concat(blocking, asking)), free), lambda x: x["span"]))


def evidence(cells: DataFrame) -> DataFrame:
    """Labelled examples from counted cells: one row per piece of evidence.

    A plus sign, the outcome of a check digit, the words before a candidate and
    the end of a spelt-out address each tell by themselves whether it is personal.  Where one of them gives the
    label, the example shows that class as 0, as if the writer had left it out.
    So a label can't be read off its example, and what the trees learn carries
    over to candidates that lack such evidence."""
    hidden = {
        "plus": F.when((F.col("plus") == 1) & F.col("digits").between(1, 3), 1.0),
        "check": F.when(F.col("check") == 1, 1.0).when(F.col("check") == 2, 0.0),
        "context": F.when(F.col("context") == 1, 1.0).when(F.col("context") == 2, 0.0),
        "suffix": F.when(F.col("suffix") == 1, 1.0).when(F.col("suffix") == 2, 0.0),
    }
    kinds = F.array(*[F.struct(F.lit(name).alias("name"), label.alias("label")) for name, label in hidden.items()])
    examples = cells.withColumn("given", F.explode(F.filter(kinds, lambda k: k["label"].isNotNull())))
    return examples.withColumns({name: F.when(F.col("given.name") == name, 0.0).otherwise(F.col(name)) for name in hidden}).withColumn(
        "label", F.col("given.label")).drop("given")


def train(docs: DataFrame, precision: float = PRECISION) -> list[int]:
    """Cells whose candidates are to be reported.

    No labels are needed: see ``evidence``.  Every text counts: half of them
    teach the trees.  On the other half, candidates are reported from the
    highest score down for as long as the hidden evidence agrees with the
    wanted precision.  Without examples of both sides nothing is reported."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    counted = texts.select(F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"), F.explode(candidates(F.col("text"))).alias("c")).groupBy(
        "half", F.col("c.cell").alias("cell"))
    cells = _classes(counted.agg(F.count(F.lit(1)).cast("double").alias("n")))
    examples = evidence(cells).coalesce(1).persist()  # at most eight rows per cell
    learn, judge = examples.where("half = 0"), examples.where("half = 1")
    if learn.select("label").distinct().count() < 2:
        examples.unpersist()
        return []
    vector = VectorAssembler(inputCols=list(CLASSES), outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=4, weightCol="n", seed=1, featuresCol="features", labelCol="label").fit(vector.transform(learn))
    chance = vector_to_array("probability")[1].alias("p")
    every = _classes(docs.sparkSession.range(0, CELLS, 1, 1).select(F.col("id").cast("int").alias("cell"))).where(
        "(check > 0) = (digits IN (4, 5)) AND (suffix > 0) = (generator = 1)")
    scores = {r["cell"]: r["p"] for r in trees.transform(vector.transform(every)).select("cell", chance).collect()}
    judged = trees.transform(vector.transform(judge)).select(chance, "n", "label").groupBy("p").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).orderBy(F.desc("p")).collect()
    examples.unpersist()
    threshold, right, seen, reported = 2.0, 0.0, 0.0, (0.0, 0.0)
    for r in judged:
        right, seen = right + r["right"], seen + r["n"]
        if r["p"] >= 0.5 and right >= precision * seen:
            threshold, reported = r["p"], (right, seen)
    log.info("held-out evidence: %d of %d reported are personal, of %d personal in all", *reported, right)
    return sorted(cell for cell, p in scores.items() if p >= threshold)


def _classes(cells: DataFrame) -> DataFrame:
    """Add the classes that ``cell`` combines."""
    rest = F.col("cell")
    columns = {}
    for name, size in reversed(CLASSES.items()):
        columns[name] = F.pmod(rest, F.lit(size)).cast("double")
        rest = F.floor(rest / size)
    return cells.withColumns(columns)


def find(docs: DataFrame, cells: list[int], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and one array of spans per kind for every row of ``docs``:
    ``email``, ``ip``, ``card``, ``phone`` and ``more`` (what the trees add,
    never overlapping the others).  Null texts are read as empty."""
    rows = docs.select(*keep, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
    rows = rows.select("*", *[standard_spans(F.col("_text"), k).alias(f"_{k}") for k in KINDS],
                       (candidates(F.col("_text")) if cells else F.array().cast("array<struct<start:bigint,end:bigint,first:bigint,last:bigint,kind:string,cell:int>>")).alias("_more"))
    accepted = F.array(*map(F.lit, cells)) if cells else F.array().cast("array<int>")
    known = F.concat(*[F.col(f"_{k}") for k in KINDS])
    chosen = F.filter("_more", lambda c: F.array_contains(accepted, c["cell"]))
    return rows.withColumn("_more", let(chosen, lambda c: without_overlap(c, known)))


def report(docs: DataFrame) -> DataFrame:
    """One row per document: the number of spans of each standard kind, a
    digest of those by kind and start, and all spans as ``kind:start:end``."""
    found = find(docs, train(docs))

    def line(kind: Column, spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", kind, s["start"], s["end"]))

    base = F.concat(*[line(F.lit(k), f"_{k}") for k in KINDS])
    more = F.transform("_more", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select("doc_id", *[F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, more), ",").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets.
    Overlapping spans become one.  Null texts and other columns stay as they are."""
    return shielded(docs, ("text",), lambda some: _redacted(some, train(some)))


def _redacted(docs: DataFrame, cells: list[int]) -> DataFrame:
    found = find(docs, cells, tuple(docs.columns))

    def named(kind: str, spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["first"].alias("first"), s["last"].alias("last"), (F.lit(kind) if kind else s["kind"]).alias("kind")))

    raw = F.col("_text").cast("binary")  # bytes are cut out at once, characters are searched for from the start

    def clean(spans: Column) -> Column:
        reached = running(F.transform(spans, lambda s: s["last"]), _higher)
        return let(reached, lambda ends: F.array_join(F.concat(
            F.zip_with(spans, F.concat(F.array(F.lit(0).cast("long")), F.slice(ends, F.lit(1), F.size(ends) - 1)), piece),
            F.array(F.substring(raw, F.element_at(ends, -1).cast("int") + 1, F.length(raw)).cast("string"))), ""))

    def piece(s: Column, at: Column) -> Column:
        """What stands between the last span and this one, and this one's mark."""
        gap = F.substring(raw, at.cast("int") + 1, (s["first"] - at).cast("int")).cast("string")
        return F.when(s["first"] >= at, F.concat(gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

    marked = found.withColumn("_spans", F.array_sort(F.concat(*[named(k, f"_{k}") for k in KINDS], named("", "_more"))))
    return marked.withColumn("text", F.when(F.size("_spans") > 0, let(F.col("_spans"), clean)).otherwise(F.col("text"))).select(*docs.columns)
