"""Link documents whose word n-grams overlap, and group them, exactly.

The Jaccard similarity of two texts' sets of five-word shingles must reach a
threshold.  Three steps keep the work close to the size of the input:

1. Sets that can be linked share one of their rarest shingles.  Each set sends
   its first shingles by hash; those that occur once are set aside, and the
   rest are taken rarest first, as far as a link needs.  Most documents drop
   out here, whatever common passages they hold.
2. Sets connected by such shingles form candidate groups.  Full sets are
   gathered for these only.  The more texts there are, the more groups touch by
   chance; so large groups are selected again by their full sets, which takes
   them apart.  What is still large is cut by size into blocks that fit one task.
3. Signature trees find the links in a block or between two.  A leaf is a set,
   a node holds the OR of the token bitmaps below it and their range of sizes.
   Two trees are descended together, and a pair of nodes is left as soon as
   its largest possible overlap is too small.  What remains is compared in
   full.  Sets known to be connected are not compared again, so a block
   returns a spanning forest and never all pairs.

Equal sets count once throughout.  Sets are named by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.columns import shielded
from graphloom.llm.components import connected_components
from graphloom.llm.text import blocks, mix, range_hashes, word_spans
from graphloom.session import checkpoint_root

WORDS = 5
PERCENT = 75
#: Shingles in one block of a candidate group (8 bytes each).
BLOCK_SHINGLES = 1 << 21
#: Shingles of a candidate group from which on its full sets select again.
LARGE_GROUP = 1 << 16
FANOUT = 4
#: Bytes of bitmaps compared at once.
PAIR_BYTES = 1 << 22
#: Most candidate sets whose names every task may hold (16 bytes each).
BROADCAST_SETS = 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending.  A text with fewer than
    ``width`` words has its whole sequence as one shingle, one without none."""
    begin, end, starts = word_spans(data, offsets)
    words = range_hashes(data, begin, end)[0]
    joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(joined)]
    joined = mix(joined)
    sets = []
    for first, last in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if last - first >= width:
            sets.append(np.unique(joined[first : last - width + 1]))
        else:
            short = np.uint64(last - first)
            for w in words[first:last]:
                short = mix(np.array([short * np.uint64(3) + w]))[0]
            sets.append(np.array([short] if last > first else [], np.uint64))
    return sets


def set_name(tokens: np.ndarray) -> int:
    """64-bit name of a set, as a signed number."""
    return int(mix(np.array([mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def least_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Fewest tokens that a set must share with any set it is linked to."""
    return -(-size * percent // 100)


def spare(size: int | np.ndarray) -> int | np.ndarray:
    """How many shared tokens the first selection asks for; never falls with size."""
    return 1 + size // 16


def _map_sets(docs: DataFrame, emit, schema: str, extra: list[str]) -> DataFrame:
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, data, offsets in blocks(batch.column(batch.num_columns - 1)):
                with np.errstate(over="ignore"):
                    sets = shingle_sets(data, offsets)
                    names = [set_name(s) for s in sets]
                yield emit(batch.slice(row, len(sets)), sets, names, seen)

    return docs.select(*extra, F.col("text").cast("string").alias("_text")).mapInArrow(mapped, schema)


def _unseen(names: list[int], seen: set[int]) -> list[int]:
    """Places of sets that this task has not sent yet (none that are empty)."""
    if len(seen) > 1_000_000:
        seen.clear()
    fresh = []
    for i, name in enumerate(names):
        if name not in seen:
            seen.add(name)
            fresh.append(i)
    return fresh


def named_sets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and the ``size`` and ``name`` of every document's set."""

    def emit(batch: pa.RecordBatch, sets: list[np.ndarray], names: list[int], _: set[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64())],
                                          [*keep, "size", "name"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return _map_sets(docs, emit, f"{kept}, size long, name long", list(keep))


def first_tokens(docs: DataFrame, percent: int) -> DataFrame:
    """(token, name, size): of each distinct set the smallest token hashes, so
    many that linked sets share at least ``spare`` of them."""

    def emit(_: pa.RecordBatch, sets: list[np.ndarray], names: list[int], seen: set[int]) -> pa.RecordBatch:
        taken = [(sets[i][: len(sets[i]) - least_overlap(len(sets[i]), percent) + spare(len(sets[i]))], i)
                 for i in _unseen(names, seen) if len(sets[i])]
        lengths = [len(t) for t, _ in taken]
        tokens = np.concatenate([t for t, _ in taken]) if taken else np.zeros(0, np.uint64)
        own = np.array([names[i] for _, i in taken], np.int64)
        sizes = np.array([len(sets[i]) for _, i in taken], np.int32)
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(np.repeat(own, lengths)), pa.array(np.repeat(sizes, lengths))],
                                          ["token", "name", "size"])

    return _map_sets(docs, emit, "token long, name long, size int", [])


def whole_sets(docs: DataFrame) -> DataFrame:
    """(name, tokens): distinct sets in full, as 64-bit numbers in bytes."""

    def emit(_: pa.RecordBatch, sets: list[np.ndarray], names: list[int], seen: set[int]) -> pa.RecordBatch:
        fresh = [i for i in _unseen(names, seen) if len(sets[i])]
        return pa.RecordBatch.from_arrays([pa.array([names[i] for i in fresh], pa.int64()), pa.array([sets[i].tobytes() for i in fresh], pa.binary())],
                                          ["name", "tokens"])

    return _map_sets(docs, emit, "name long, tokens binary", [])


def rare_keys(tokens: DataFrame, percent: int, whole: bool = False) -> DataFrame:
    """(token, name, size) such that linked sets have at least one token in common.

    ``tokens`` are those of :func:`first_tokens`, or ``whole`` sets.  Tokens
    found once come first and join nothing; then come the others by rising
    frequency.  A set that is mostly its own sends nothing."""
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = tokens.join(shared, "token").groupBy("name", "size").agg(F.array_sort(F.collect_set(F.struct("n", "token"))).alias("t"))
    least = F.ceil(F.col("size") * percent / 100)
    if whole:
        sent, common = F.col("size"), least
    else:
        sent, common = F.col("size") - least + 1 + F.floor(F.col("size") / 16), 1 + F.floor(least / 16)
    wanted = sent - common + 1
    take = (wanted - (sent - F.size("t"))).cast("int")
    return own.where(take > 0).select("name", "size", F.explode(F.slice("t", F.lit(1), take)).alias("k")).select("k.token", "name", "size")


def candidate_groups(keys: DataFrame) -> DataFrame:
    """(name, component, size) of the sets that are connected by common keys."""
    centres = keys.groupBy("token").agg(F.min("name").alias("centre"), F.max("name").alias("last")).where("centre != last")
    edges = keys.join(centres, "token").where("name != centre").select(F.col("name").alias("a"), F.col("centre").alias("b")).distinct()
    return connected_components(edges).withColumnRenamed("node", "name").join(keys.select("name", "size").distinct(), "name")


def taken_apart(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``groups`` with the large ones selected again by all tokens of their sets.

    A linked set has most of its tokens in common with another one.  Sets that
    merely share some passage with others drop out, and no longer connect them."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, tokens in zip(*[batch.column(c) for c in range(3)], strict=True):
                own = np.frombuffer(tokens.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), name.as_py())), pa.array(np.full(len(own), size.as_py(), np.int32))],
                                                 ["token", "name", "size"])

    large = groups.groupBy("component").agg(F.sum("size").alias("total")).where(F.col("total") > LARGE_GROUP).select("component").checkpoint()
    if large.isEmpty():
        return groups
    tokens = groups.join(large, "component", "left_semi").join(sets, "name").select("name", "size", "tokens").mapInArrow(
        listed, "token long, name long, size int").checkpoint()
    again = candidate_groups(rare_keys(tokens, percent, whole=True).checkpoint())
    return groups.join(large, "component", "left_anti").unionByName(again)


class SignatureTree:
    """Token bitmaps and size ranges of some sets, and of groups of them.

    ``levels`` goes from the sets up to the root.  Each level holds bitmaps,
    smallest and largest size, and the most tokens of a set that share a bit
    with another token of it."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        sizes = np.array([len(s) for s in sets])
        words = bits // 64
        maps = np.zeros((len(sets), words), np.uint64)
        step = max(1, (1 << 23) // bits)
        for k in range(0, len(sets), step):
            some = sets[k : k + step]
            marks = np.zeros((len(some), bits), bool)
            marks[np.repeat(np.arange(len(some)), sizes[k : k + step]), (np.concatenate(some) % np.uint64(bits)).astype(np.int64)] = True
            maps[k : k + step] = np.packbits(marks, axis=1).view(np.uint64)
        slack = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, slack)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, slack = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at, axis=0), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at)))


def possible(a: tuple, i: np.ndarray, b: tuple, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below node ``i`` may be linked to one below node ``j``."""
    (maps, low, high, slack), (maps2, low2, high2, slack2) = a, b
    fits = (high[i] * 100 >= low2[j] * percent) & (high2[j] * 100 >= low[i] * percent)
    common = np.bitwise_count(maps[i] & maps2[j]).sum(1, dtype=np.int64)
    overlap = np.minimum(np.minimum(high[i], high2[j]), common + np.minimum(slack[i], slack2[j]))
    return fits & (overlap * (100 + percent) >= percent * (low[i] + low2[j]))


def is_linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def spanning_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Which sets belong together, by links inside ``left`` or between ``left``
    and ``right`` (numbered on from ``left``): a pair of each set and the one
    that stands for its group."""
    sets = left + (right or [])
    if len(sets) == 2:
        return [(0, 1)] if is_linked(*sets, percent) else []
    # texts that are nearly the same mostly share their smallest token
    order = [sorted(range(len(side)), key=lambda i: int(side[i][0])) for side in (left, right or [])]
    place = np.array(order[0] + [len(left) + i for i in order[1]])
    sets = [sets[i] for i in place]
    group = np.arange(len(sets))

    def join(i: int, j: int) -> None:
        if group[i] != group[j] and is_linked(sets[i], sets[j], percent):
            group[group == group[j]] = group[i]

    for i in range(len(sets) - 1):
        join(i, i + 1)
    bits = 1 << int(np.clip(np.ceil(np.log2(8 * np.median([len(s) for s in sets]))), 8, 16))
    one = SignatureTree(sets[: len(left)], bits)
    two = SignatureTree(sets[len(left) :], bits) if right else one

    def uniform(start: int, tree: SignatureTree) -> list[np.ndarray]:
        """Per node the group that all sets below belong to, or -1."""
        levels = [group[start : start + len(tree.levels[0][0])].copy()]
        for _ in tree.levels[1:]:
            at = np.arange(0, len(levels[-1]), FANOUT)
            low, high = np.minimum.reduceat(levels[-1], at), np.maximum.reduceat(levels[-1], at)
            levels.append(np.where(low == high, low, -1))
        return levels

    same, same2 = uniform(0, one), uniform(len(left) if right else 0, two)
    shift = len(left) if right else 0
    most = max(1, PAIR_BYTES * 8 // bits)
    stack = [(len(one.levels) - 1, len(two.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        a, b, i, j = stack.pop()
        if len(i) > most:
            stack += [(a, b, i[k : k + most], j[k : k + most]) for k in range(0, len(i), most)]
            continue
        known = (same[a][i] >= 0) & (same[a][i] == same2[b][j])
        i, j = i[~known], j[~known]
        keep = possible(one.levels[a], i, two.levels[b], j, percent)
        i, j = i[keep], j[keep]
        if a == b == 0:
            for x, y in zip(i.tolist(), j.tolist(), strict=True):
                if right or x < y:
                    join(x, shift + y)
            continue
        if a >= b:  # the higher node opens, both in a tree with itself
            i, j = (i[:, None] * FANOUT + np.arange(FANOUT)).ravel(), np.repeat(j, FANOUT)
            a -= 1
            inside = i < len(one.levels[a][0])
            i, j = i[inside], j[inside]
        if b > a:
            j, i = (j[:, None] * FANOUT + np.arange(FANOUT)).ravel(), np.repeat(i, FANOUT)
            b -= 1
            inside = j < len(two.levels[b][0])
            i, j = i[inside], j[inside]
        if not right and a == b:
            i, j = i[i <= j], j[i <= j]
        if len(i):
            stack.append((a, b, i, j))
    return [(int(place[g]), int(place[i])) for i, g in enumerate(group) if g != i]


def candidate_blocks(groups: DataFrame, percent: int) -> DataFrame:
    """(name, component, task, side): where each candidate set is compared.

    Small groups are dealt into tasks whole.  Large ones are cut by size, and
    every two blocks whose sizes allow a link make a task."""
    histogram = groups.groupBy("component", "size").agg(F.sum("size").alias("n"))
    upto = Window.partitionBy("component").orderBy("size")
    levels = histogram.select("component", "size", "n", F.sum("n").over(upto).alias("end"),
                              F.sum("n").over(Window.partitionBy("component")).alias("total")).checkpoint()
    total = levels.agg(F.sum("n")).first()[0] or 0
    tasks = max(1, -(-total // BLOCK_SHINGLES)) * 8
    placed = groups.join(levels, ["component", "size"])
    small = placed.where(F.col("total") <= BLOCK_SHINGLES).select(
        "name", "component", F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string").alias("task"), F.lit(0).alias("side"))
    large = placed.where(F.col("total") > BLOCK_SHINGLES).withColumn("block", (
        F.floor((F.col("end") - F.col("n")) / BLOCK_SHINGLES) + F.pmod(F.xxhash64("name"), 1 + F.floor(F.col("n") / BLOCK_SHINGLES))).cast("long"))
    spans = large.groupBy("component", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    other = spans.select("component", F.col("block").alias("next"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    fits = (F.col("high") * 100 >= F.col("low2") * percent) & (F.col("high2") * 100 >= F.col("low") * percent)
    pairs = spans.join(other, "component").where((F.col("block") <= F.col("next")) & fits)
    task = F.concat_ws("/", "component", "block", "next")
    sides = pairs.select("component", F.explode(F.when(F.col("block") == F.col("next"), F.array(
        F.struct("block", task.alias("task"), F.lit(0).alias("side")))).otherwise(F.array(
            F.struct("block", task.alias("task"), F.lit(0).alias("side")),
            F.struct(F.col("next").alias("block"), task.alias("task"), F.lit(1).alias("side"))))).alias("s")).select("component", "s.*")
    return small.unionByName(large.join(sides, ["component", "block"]).select("name", "component", "task", "side"))


def linked_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(a, b): links between distinct sets, enough to connect all that belong together."""
    checkpoint_root(docs.sparkSession)
    groups = candidate_groups(rare_keys(first_tokens(docs, percent), percent).checkpoint()).checkpoint()
    names = groups.select("name")
    few = names.limit(BROADCAST_SETS + 1).count() <= BROADCAST_SETS
    sets = whole_sets(docs).join(F.broadcast(names) if few else names, "name").groupBy("name").agg(F.first("tokens").alias("tokens")).checkpoint()
    where = candidate_blocks(taken_apart(groups, sets, percent).checkpoint(), percent)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        component, side, names = (table[c].to_numpy() for c in ("component", "side", "name"))
        tokens = [np.frombuffer(t.as_buffer(), np.uint64) for t in table["tokens"]]
        edges = np.flatnonzero(np.diff(component, prepend=component[0] - 1 if len(component) else 0))
        a, b = [], []
        for first, last in zip(edges, np.append(edges[1:], len(component)), strict=True):
            rows = np.arange(first, last)
            rows = np.concatenate([rows[side[rows] == 0], rows[side[rows] == 1]])
            cut = int((side[rows] == 0).sum())
            for i, j in spanning_links([tokens[r] for r in rows[:cut]], [tokens[r] for r in rows[cut:]] or None, percent):
                a.append(names[rows[i]])
                b.append(names[rows[j]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return where.join(sets, "name").groupBy("task").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, size, name) of all documents, and (name, component,
    component_id) of all sets: ``component`` names the group itself."""
    links = linked_sets(docs, percent)
    own = named_sets(docs).checkpoint()
    reached = connected_components(links).withColumnRenamed("node", "name")
    firsts = own.where("size > 0").groupBy("name").agg(F.min("doc_id").alias("first")).join(reached, "name", "left").withColumn(
        "component", F.coalesce("component", "name"))
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    return own, firsts.join(least, "component").select("name", "component", "component_id")


def _component(own: DataFrame, names: DataFrame) -> DataFrame:
    return own.join(names, "name", "left").withColumn("component_id", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")))


def group_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Texts that are null or without words have no shingles and are
    alone.  Repeated rows are equal texts and share a component; null doc_ids
    are linked like others but never name a component."""
    return _component(*_grouped(docs, percent)).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def one_per_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id.

    Rows without words all stay.  Where a doc_id is null or repeats, its rows
    are told apart by their texts: different texts under one doc_id each lead
    their own group.  A null doc_id leads only where a group has no other.
    Columns stay as they are."""
    return shielded(docs, ("doc_id", "text"), lambda some: _one_per_group(some, percent))


def _one_per_group(docs: DataFrame, percent: int) -> DataFrame:
    own, names = _grouped(docs, percent)
    names = names.checkpoint()
    repeated = own.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id")).checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    gone = _component(own, names).where("doc_id != component_id").select(F.col("doc_id").alias("_id"))
    apart = gone.unionByName(repeated).distinct().checkpoint()
    few = apart.limit(BROADCAST_SETS + 1).count() <= BROADCAST_SETS
    kept = docs.join(F.broadcast(apart) if few else apart, same, "left_anti")
    if repeated.isEmpty():
        return kept
    again = docs.join(F.broadcast(repeated) if few else repeated, same, "left_semi")
    again = _component(named_sets(again, tuple(docs.columns)), names)
    leading = again.where("size > 0 and component_id <=> doc_id").dropDuplicates(["component"])
    return kept.unionByName(leading.select(*docs.columns)).unionByName(again.where("size = 0").select(*docs.columns))
