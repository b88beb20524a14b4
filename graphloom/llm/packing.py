"""Pack tokenised documents into fixed-length training sequences.

Packing is a cutting-stock problem: sequences are the stock, pieces of
documents the orders.  The work that grows with the corpus runs in Spark:
tokenising, the histogram of piece lengths, ranking the pieces of each length
class and placing them.  Only the histogram, at most one row per possible
length, reaches the driver.  There, column generation solves the linear
program over filling patterns: dynamic programming for the knapsack prices new
patterns until none would save a sequence.  Rounded patterns then give each
ranked piece its sequence.

Documents longer than a sequence are cut at multiples of its length.  All
other documents stay whole.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.ranks import rank_in_group
from graphloom.llm.text import blocks
from graphloom.session import checkpoint_root

CAPACITY = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

#: Most length classes of the linear program, and the unit their sizes are multiples of.
LENGTH_CLASSES = 160
LENGTH_UNIT = 8
#: Column generation stops within this share of the optimum.
GAP = 0.003

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    The tokenizer drops white space and never joins characters across it, so
    the ids of a text are those of its words in order.  Words of ASCII and
    Latin-1 letters, digits and signs are split here and go straight to the
    vocabulary's merge model; all others take the tokenizer's whole path."""

    #: Most words, and most parts of words, whose ids are remembered.
    CACHE = 300_000
    PART_CACHE = 50_000
    #: ASCII signs and digits, and the lower-case letters up to U+00FF.
    PLAIN = re.compile("[!-@\\[-~ß-öø-ÿ]+")
    #: The tokenizer's own split of a word, for plain characters.
    SPLIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.encode_special_tokens = True  # words are never special, see ``texts``
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values() if t.special]
        self.model = self.whole.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the vocabulary spells letters beyond ASCII.
        self.spelling = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelt = part if part.isascii() else part.translate(self.spelling)
            ids = array("I", [t.id for t in self.model.tokenize(spelt)]).tobytes()
            if len(self.parts) >= self.PART_CACHE:
                self.parts.clear()
            self.parts[part] = ids
        return ids

    def words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        if len(self.known) > self.CACHE:
            self.known.clear()
        known, out, rest = self.known, [], []
        for i, word in enumerate(words):
            ids = known.get(word)
            if ids is None:
                low = word if word.isascii() else word.lower()
                if self.PLAIN.fullmatch(low):
                    ids = known[word] = b"".join([self._part(p) for p in self.SPLIT.findall(low)])
                else:
                    rest.append(i)
            out.append(ids)
        for start in range(0, len(rest), 10_000):
            some = rest[start : start + 10_000]
            for i, e in zip(some, self.whole.encode_batch([words[i] for i in some], add_special_tokens=False), strict=True):
                out[i] = array("I", e.ids).tobytes()
        return out

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts, and where each text's ids start."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(column))
        starts = np.asarray(words.offsets, np.int64)
        coded = words.flatten().dictionary_encode()
        ids = self.words(_strings(coded.dictionary))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts = np.cumsum(lengths) - lengths
        index = np.asarray(coded.indices)
        taken = lengths[index]
        ends = np.concatenate([[0], np.cumsum(taken)])
        source = np.repeat(firsts[index] - ends[:-1], taken) + np.arange(ends[-1])
        flat = np.frombuffer(b"".join(ids), np.uint32)
        return self._with_special(column, flat[source], ends[starts - starts[0]])

    def _with_special(self, column: pa.Array, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same, but texts that hold a special token's name are encoded
        whole, since the name has an id of its own wherever it stands."""
        named = np.zeros(len(column), bool)
        for name in self.special:
            named |= pc.fill_null(pc.match_substring(column, name), False).to_numpy(zero_copy_only=False)
        if not named.any():
            return ids, starts
        parts = np.split(ids, starts[1:-1])
        self.whole.encode_special_tokens = False
        for row in np.flatnonzero(named):
            parts[row] = np.array(self.whole.encode(column[row].as_py(), add_special_tokens=False).ids, np.uint32)
        self.whole.encode_special_tokens = True
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _strings(words: pa.Array) -> list[str]:
    """``words``, which hold no white space, as Python strings (much faster
    than converting them one by one)."""
    if not len(words):
        return []
    one_list = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string()))
    return pc.binary_join(one_list, "\n")[0].as_py().split("\n")


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenised pieces of ``docs`` (doc_id, text): start, length, CRC-32 of
    the ids and the document's token count, each text closed by ``END_ID``.
    A null or empty text is one piece holding only that id."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(vocabulary)
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            keys = np.asarray(batch.column(0).cast(pa.int64()).to_pylist(), object)
            texts = batch.column(1).fill_null("")
            for row, _, offsets in blocks(texts, 4 << 20):
                n = len(offsets) - 1
                ids, starts = encoder.texts(texts.slice(row, n))
                out = []
                for k in range(n):
                    own = np.concatenate([ids[starts[k] : starts[k + 1]], end])
                    out += [(keys[row + k], at, min(capacity, len(own) - at), zlib.crc32(own[at : at + capacity]), len(own))
                            for at in range(0, len(own), capacity)]
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenise, PIECE_SCHEMA)


_encoders: dict[int, WordEncoder] = {}


def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process, so later tasks find its words known."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def length_classes(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Ascending upper lengths of the classes pieces are rounded up to.

    Narrow where pieces are many: widths that fall with the square root of
    the density lose the least by rounding."""
    density = np.zeros(capacity + 1)
    density[lengths] = np.sqrt(counts)
    share = np.cumsum(density) / density.sum()
    tops = np.searchsorted(share, np.linspace(0, 1, LENGTH_CLASSES)[1:] - 1e-12)
    tops = -(-tops // LENGTH_UNIT) * LENGTH_UNIT
    return np.unique(np.minimum(np.append(tops, -(-lengths.max() // LENGTH_UNIT) * LENGTH_UNIT), capacity))


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size to put in one sequence for the highest
    total price (unbounded knapsack by dynamic programming)."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        n = fitting[room]
        value[room], choice[room] = value[room - 1], -1
        if n:
            options = value[room - sizes[:n]] + prices[:n]
            k = int(options.argmax())
            if options[k] > value[room]:
                value[room], choice[room] = options[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        k = choice[room]
        if k < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= sizes[k]
    return pattern


def column_generation(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each: the fewest sequences, as a
    linear program, that hold ``demand`` pieces of each size."""
    n = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    cost = np.ones(n)
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ demand
    for _ in range(20 * n + 100):
        prices = cost @ inverse
        if prices.min() < -1e-9:  # a surplus piece is worth having
            k = int(prices.argmin())
            entering, price = np.zeros(n), 0.0
            entering[k] = -1
        else:
            entering, price = best_pattern(sizes, prices, capacity).astype(float), 1.0
            saved = prices @ entering
            if saved <= 1 + GAP:
                break
        step = inverse @ entering
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[:, out], cost[out] = entering, price
    real = cost > 0
    return columns.T[real].astype(np.int64), used[real]


def whole_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole numbers of sequences for them that hold every piece.

    The linear program's solution is rounded down.  What is left, less than
    one sequence per pattern, is packed largest first."""
    patterns, used = column_generation(sizes, demand, capacity)
    times = np.floor(used + 1e-6).astype(np.int64)
    left = demand - times @ patterns
    room, extra = np.zeros(0, np.int64), []
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(max(0, int(left[k]))):
            free = np.flatnonzero(room >= sizes[k])
            if not len(free):
                room = np.append(room, capacity)
                extra.append(np.zeros(len(sizes), np.int64))
                free = [len(room) - 1]
            room[free[0]] -= sizes[k]
            extra[free[0]][k] += 1
    if extra:
        patterns, times = np.vstack([patterns, *extra]), np.append(times, np.ones(len(extra), np.int64))
    return patterns[times > 0], times[times > 0]


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text), with its place.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset.  Pieces of a document tile its tokens, and pieces of a sequence
    tile it from 0.  Repeated rows are packed as often as they occur, null
    doc_ids stay null, an empty table gives no rows, and further columns are
    ignored."""
    checkpoint_root(docs.sparkSession)
    pieces = document_pieces(docs, vocabulary, capacity).checkpoint()
    histogram = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("length")
    if histogram.empty:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)
    tops = length_classes(lengths, counts, capacity)
    demand = np.bincount(np.searchsorted(tops, lengths), counts, len(tops)).astype(np.int64)
    patterns, times = whole_patterns(tops[demand > 0] // LENGTH_UNIT, demand[demand > 0], capacity // LENGTH_UNIT)
    tops = tops[demand > 0]
    first_sequence = np.cumsum(times) - times
    #: Per class: the patterns holding it, the first rank each takes and its pieces per sequence.
    slots = []
    for k in range(len(tops)):
        holding = np.flatnonzero(patterns[:, k])
        per = patterns[holding, k]
        taken = per * times[holding]
        slots.append((np.cumsum(taken) - taken, per, first_sequence[holding]))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kind, rank = frame.pop("class").to_numpy(), frame.pop("rank").to_numpy()
            sequence = np.zeros(len(frame), np.int64)
            for k in np.unique(kind):
                rows = np.flatnonzero(kind == k)
                begin, per, first = slots[k]
                p = np.searchsorted(begin, rank[rows], side="right") - 1
                sequence[rows] = first[p] + (rank[rows] - begin[p]) // per[p]
            yield frame.assign(sequence_id=sequence)

    bounds = F.array(*[F.lit(int(t)) for t in tops[:-1]]) if len(tops) > 1 else F.expr("array(0)").cast("array<int>")
    found = F.size(F.filter(bounds, lambda top: (top > 0) & (top < F.col("length"))))
    ranked = rank_in_group(pieces.withColumn("class", found), "class",
                           [F.col(c) for c in ("doc_id", "start", "ids_crc32")], int(counts.sum()))
    placed = ranked.select(*pieces.columns, "class", "rank").mapInPandas(place, PIECE_SCHEMA + ", sequence_id long")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (by default that in TOKENIZER_DIR), as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()
