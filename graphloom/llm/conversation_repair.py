"""Repair of damaged conversations by the cheapest edits.

A whole conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Turns are kept, given another role, deleted or
inserted at fixed costs, and of equally cheap repairs the one whose edits come
first in the alphabet is taken.

That choice needs the cost of everything that follows, for each of four
states.  These cost vectors are stored only at the ends of blocks of about
``sqrt(n)`` turns, n being the longest conversation's.  Walking forward, the
vectors inside one block are worked out again from the one at its end.  Both
passes stream over one character a turn, so a conversation of any length needs
the memory of one block; its texts never take part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.ordering import ordinal

Edit = tuple[int, str, int, str | None]

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: States: nothing yet, after the system turn, after a user turn, after a pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
ENDS = (EMPTY, PAIR)
FREE = tuple(0.0 if s in ENDS else math.inf for s in range(4))
#: The turn that may be written in a state, apart from a system turn at the start, and the state after it.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", PAIR), PAIR: ("user", USER)}

#: Codes of the faults; 0 is none.
BLANK, DUPLICATE, CUT_OFF = 1, 2, 3
MIN_BLOCK = 64


def with_inserts(costs: Sequence[float]) -> tuple[float, ...]:
    """Costs once turns may be inserted before what follows: at most three
    inserts pay, as more would come back to the same state."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[s][1]]) for s, c in enumerate(costs)]
    return tuple(costs)


def choices(code: str, state: int) -> Iterator[tuple[str, float, int]]:
    """Edits of one turn in a state, in the alphabet's order, with their cost
    and the state after them.  ``code`` is a role's initial and a fault's digit."""
    initial, fault = code
    yield "D", DELETE, state
    if fault in "12":
        return
    extra = TRUNCATED if fault == "3" else 0
    role, after = NEXT[state]
    if initial == role[0]:
        yield "K", KEEP + extra, after
    elif initial == "s" and state == EMPTY:
        yield "K", KEEP + extra, SYSTEM
    yield "R", REROLE + extra, after


def costs_before(codes: list[str], after: tuple[float, ...]) -> list[tuple[float, ...]]:
    """Cost vectors before each turn of a block and after its last one."""
    vectors = [after]
    for code in reversed(codes):
        after = vectors[-1]
        vectors.append(with_inserts([min(c + after[t] for _, c, t in choices(code, s)) for s in range(4)]))
    return vectors[::-1]


def walk(codes: list[str], after: tuple[float, ...], state: int, last: bool) -> tuple[list[Edit], int]:
    """The first of the cheapest edits of a block as (turn number, edit, cost,
    new role), and the state after them.  ``last``: the conversation ends here."""
    vectors = costs_before(codes, after)
    edits: list[Edit] = []
    for i in range(len(codes) + last):
        while i < len(codes) or state not in ENDS:
            role, after_insert = NEXT[state]
            options = [("I", INSERT, after_insert, vectors[i][after_insert])]
            if i < len(codes):
                options += [(e, c, t, vectors[i + 1][t]) for e, c, t in choices(codes[i], state)]
            edit, cost, state, _ = min(o for o in options if o[1] + o[3] == vectors[i][state])
            edits.append((i, edit, cost, role if edit in "IR" else None))
            if edit != "I":
                break
    return edits, state


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*[batch.column(n).to_pylist() for n in names])


def _split(codes: str) -> list[str]:
    return [codes[i : i + 2] for i in range(0, len(codes), 2)]


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cost vector after each block; blocks come last one first."""
    conversation, costs = object(), FREE
    for batch in batches:
        after, ends = [], []
        for conv, codes in _columns(batch, "conv_id", "codes"):
            ends.append(conv != conversation)
            if conv != conversation:
                conversation, costs = conv, with_inserts(FREE)
            after.append(costs)
            costs = costs_before(_split(codes), costs)[0]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(after, pa.list_(pa.float64())), pa.array(ends, pa.bool_())],
            names=[*batch.schema.names, "after", "last"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block; blocks come in order."""
    conversation, state = object(), EMPTY
    for batch in batches:
        rows = []
        for conv, start, codes, after, last in _columns(batch, "conv_id", "start", "codes", "after", "last"):
            if conv != conversation:
                conversation, state = conv, EMPTY
            edits, state = walk(_split(codes), tuple(after), state, last)
            rows += [(conv, start + i, step, edit, cost, role) for step, (i, edit, cost, role) in enumerate(edits)]
        types = (batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["conv_id", "pos", "step", "edit", "cost", "new_role"])


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns (``pos``) and give each the code of its first ``fault``.

    Turns follow their number, unnumbered ones first; equal numbers follow
    role and text.  A turn is blank without any visible character, a duplicate
    if role and text came before in its conversation, and cut off if it
    doesn't end in ``.``, ``!`` or ``?``.  Null roles and texts count as
    empty, turns without a conversation as one conversation.  Other columns
    are left out."""
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed, _ = ordinal(turns, order)
    said = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    first = placed.groupBy("conv_id", said.alias("said")).agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("new"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(F.col("new").isNull(), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(0))
    return placed.join(first, "pos", "left").withColumn("fault", fault).drop("new")


def find_edits(faults: DataFrame) -> DataFrame:
    """(conv_id, pos, step, edit, cost, new_role) of the cheapest repairs, in
    order of pos and step; an inserted turn comes before the one at ``pos``."""
    longest = faults.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    size = max(MIN_BLOCK, math.isqrt(longest))
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.col("fault").cast("string"))
    blocks = faults.groupBy("conv_id", F.expr(f"pos div {size}").alias("block")).agg(
        F.min("pos").alias("start"), F.array_sort(F.collect_list(F.struct("pos", code.alias("code")))).alias("turns")
    ).select("conv_id", "start", F.array_join("turns.code", "").alias("codes"))
    conv = f"conv_id {faults.schema['conv_id'].dataType.simpleString()}"
    vectors = blocks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("start")).mapInArrow(
        _checkpoints, f"{conv}, start long, codes string, after array<double>, last boolean")
    return vectors.repartition("conv_id").sortWithinPartitions("conv_id", "start").mapInArrow(
        _edits, f"{conv}, pos long, step int, edit string, cost long, new_role string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their faults, and every edit with its cost and the role
    and text that it leaves: none for deleted turns, no text for inserted ones."""
    faults = find_faults(turns).checkpoint()
    edits = find_edits(faults).checkpoint()
    kept = F.col("edit").isin("K", "R")
    columns = ["conv_id", "pos", "step", "edit", "cost"]
    texts = edits.where(kept).join(faults.select("pos", "role", "text"), "pos").select(
        *columns, F.coalesce("new_role", "role").alias("role"), "text")
    others = edits.where(~kept).select(
        *columns, F.col("new_role").alias("role"), F.when(F.col("edit") == "I", "").alias("text"))
    return faults, texts.unionByName(others)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation: its cost, its edits as one word, and a digest
    fed turn by turn, so that no conversation's text is held in memory."""
    conversation, cost, audit, digest = object(), 0, [], None
    kind = pa.int64()

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([conversation], kind), pa.array([cost], pa.int64()), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
            names=["conv_id", "cost", "audit", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, edit, price, role, text in _columns(batch, "conv_id", "edit", "cost", "role", "text"):
            if conv != conversation:
                if digest:
                    yield result()
                conversation, cost, audit, digest, between = conv, 0, [], hashlib.sha256(), ""
            cost += price
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
    if digest:
        yield result()


def report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations``, also of those without turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` the neighbours whose roles can't
    follow each other.  ``cost`` and ``audit`` tell the repair's price and
    edits, ``repaired_sha256`` is a digest of the lines that it leaves."""
    faults, edits = repair(turns)
    initial = F.substring("role", 1, 1)
    before = faults.select((F.col("pos") + 1).alias("pos"), F.col("conv_id").alias("_conv"), initial.alias("_initial"))
    illegal = F.col("_initial").isNotNull() & F.col("conv_id").eqNullSafe(F.col("_conv")) & ~F.concat(
        "_initial", initial).isin("su", "ua", "au")
    counts = faults.join(before, "pos", "left").groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == code).alias(name) for code, name in
          ((BLANK, "blank"), (DUPLICATE, "duplicate"), (CUT_OFF, "truncated"))],
        F.count_if(illegal).alias("illegal"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, cost long, audit string, repaired_sha256 string"
    repairs = edits.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "step").mapInArrow(_digests, schema)
    out = conversations.select("conv_id").distinct()
    for part in (counts, repairs):
        part = part.withColumnRenamed("conv_id", "_conv")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    zero = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return out.fillna(zero | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
