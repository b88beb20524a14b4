"""Phrases whose words stand together more often than chance would have it.

Counting every sequence of words would move the corpus several times over.
Instead a first pass adds up words and word pairs in numbered slots and marks
the slots that reach the least count.  A second pass reads only runs of marked
pairs, and each shard turns them into sorted word sequences with counts.

Those of all shards meet in ranges of their first words and are added up.  Each
range builds an acyclic automaton from its sorted sequences: states are the
shared beginnings, weighted with all sequences that pass through.  A state is
final once the next sequence leaves it, so only one path is ever open.  The
parts of a phrase are looked up among the states.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.ordering import range_partitions
from graphloom.llm.text import blocks, mix, range_hashes, word_spans
from graphloom.operators.joins import lookup_join
from graphloom.session import checkpoint_root

LONGEST = 5
BLOCK_BYTES = 4 << 20
#: Slots that count words and pairs.  More of them tell rare pairs apart in larger corpora.
SLOT_BITS = 27
#: Slots are added up in ranges of this many bits, one range at a time.
RANGE_BITS = 20
#: Ranges of first words; there are more where the input fills more partitions.
MIN_RANGES = 64

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True

Words = tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def read_words(batch: pa.RecordBatch) -> Iterator[Words]:
    """For blocks of texts (column 1) of one language (column 0): language,
    bytes, beginnings and ends of words, their slots, and the slots of the
    pairs that they begin, -1 at the end of a piece."""
    languages = batch.column(0).fill_null("und").dictionary_encode()
    codes = languages.indices.to_numpy()
    for code, language in enumerate(languages.dictionary.to_pylist()):
        seed = np.uint64(int.from_bytes(language.encode()[:8], "little"))
        texts = batch.column(1).filter(pa.array(codes == code))
        for _, data, offsets in blocks(texts, BLOCK_BYTES):
            begin, end, first = word_spans(data, offsets, _ENDS_WORD)
            if not len(begin):
                continue
            (hashes,) = range_hashes(data, begin, end)
            piece = np.cumsum(_ENDS_PIECE[data])[begin]
            joined = piece[1:] == piece[:-1]
            starts = first[(first > 0) & (first < len(begin))]
            joined[starts - 1] = False
            pairs = np.full(len(begin), -1, np.int64)
            pairs[:-1][joined] = slots(mix(hashes[:-1] * np.uint64(3) + hashes[1:]) ^ seed)[joined]
            yield language, data, begin, end, slots(hashes ^ seed), pairs


def slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the used slots, a row for each range of slots."""
    for batch in batches:
        for _, _, _, _, words, pairs in read_words(batch):
            used, counts = np.unique(np.concatenate([words, pairs[pairs >= 0]]), return_counts=True)
            ranges = used >> RANGE_BITS
            first = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
            ends = [*first[1:], len(used)]
            inside = (used & ((1 << RANGE_BITS) - 1)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges[first]),
                 pa.array([inside[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                 pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(first, ends)], pa.binary())],
                names=["range", "slots", "counts"])


def mark_slots(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up sorted rows of :func:`count_slots`; a bit for each slot of a
    range tells whether it reaches ``least``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals = None, np.zeros(1 << RANGE_BITS, np.int64)

        def result() -> pa.RecordBatch:
            bits = np.packbits(totals >= least).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([bits], pa.binary())], names=["range", "bits"])

        for batch in batches:
            for number, used, counts in zip(*[c.to_pylist() for c in batch.columns]):
                if number != current:
                    if current is not None:
                        yield result()
                    current = number
                    totals[:] = 0
                totals[np.frombuffer(used, np.uint32)] += np.frombuffer(counts, np.uint32)
        if current is not None:
            yield result()

    return mark


def marked_runs(slot_bits: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """How many words, up to ``LONGEST``, each word begins that are linked by
    marked pairs; 0 if the word itself isn't marked."""

    def marked(numbers: np.ndarray) -> np.ndarray:
        return (slot_bits[numbers >> 3] >> (7 - (numbers & 7)).astype(np.uint8)) & 1 == 1

    linked = np.zeros(len(words) + LONGEST, bool)
    linked[: len(words)] = (pairs >= 0) & marked(np.maximum(pairs, 0))
    length, going = np.ones(len(words), np.int64), np.ones(len(words), bool)
    for step in range(LONGEST - 1):
        going &= linked[step : step + len(words)]
        length += going
    return np.where(marked(words), length, 0)


def shard_sequences(slot_bits: bytes, ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted marked words and runs of marked pairs with their counts.

    Each shard gives a row per language and range of first words; its phrases
    are joined by line ends, which no phrase holds.  The empty phrase of range
    0 counts all words of the language."""
    bits = np.frombuffer(slot_bits, np.uint8)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, data, begin, end, words, pairs in read_words(batch):
                length = marked_runs(bits, words, pairs)
                single, run = np.flatnonzero(length), np.flatnonzero(length > 1)
                start = np.concatenate([begin[single], begin[run]])
                stop = np.concatenate([end[single], end[run + length[run] - 1]])
                place = np.concatenate([words[single], pairs[run]]) % ranges
                (hashes,) = range_hashes(data, start, stop)
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                raw = data.tobytes().lower()
                found: dict[int, list[tuple[bytes, int]]] = {0: [(b"", len(begin))]}
                for number, a, b, n in zip(*[x.tolist() for x in (place[first], start[first], stop[first], counts)]):
                    found.setdefault(number, []).append((b" ".join(raw[a:b].split()), n))
                rows = [(number, language, *zip(*sorted(sequences))) for number, sequences in found.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows]),
                     pa.array([b"\n".join(r[2]) for r in rows], pa.binary()),
                     pa.array([np.array(r[3], np.int64).tobytes() for r in rows], pa.binary())],
                    names=["range", "lang", "phrases", "counts"])

    return collect


def heavy_states(sequences: dict[str, int], least: int) -> Iterator[tuple[str, int]]:
    """Phrases of at least ``least`` occurrences, from an acyclic automaton
    that is built from the sorted sequences.

    ``path`` holds the open states, each a word and the weight of all sequences
    through it.  A state closes when a sequence leaves it.  Single words are
    sequences of their own, so a run doesn't count for its first word."""
    path: list[list] = []
    for phrase in [*sorted(sequences, key=lambda p: p.split(" ")), None]:
        words = [] if phrase is None else phrase.split(" ")
        depth = 0
        while depth < min(len(path), len(words)) and path[depth][0] == words[depth]:
            depth += 1
        while len(path) > depth:
            if path[-1][1] >= least:
                yield " ".join([word for word, _ in path]), path[-1][1]
            path.pop()
        path += [[word, 0] for word in words[depth:]]
        for state in path[min(len(words) - 1, 1) :]:
            state[1] += sequences[phrase]


def unite_shards(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the sequences of all shards, one range and language after the
    other, and give the states that reach ``least`` as (lang, phrase, n)."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sequences = None, {}

        def result() -> pa.RecordBatch:
            rows = [("", sequences.pop(""))] if "" in sequences else []
            rows += heavy_states(sequences, least)
            return pa.RecordBatch.from_arrays(
                [pa.array([current[1]] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.int64())], names=["lang", "phrase", "n"])

        for batch in batches:
            for number, language, phrases, counts in zip(*[c.to_pylist() for c in batch.columns]):
                if (number, language) != current:
                    if current:
                        yield result()
                    current, sequences = (number, language), {}
                for phrase, n in zip(phrases.decode().split("\n"), np.frombuffer(counts, np.int64).tolist()):
                    sequences[phrase] = sequences.get(phrase, 0) + n
        if current:
            yield result()

    return unite


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of up to ``LONGEST`` words that occur
    at least ``least`` times, and (lang, n) with the words of each language."""
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = texts.mapInArrow(count_slots, "range long, slots binary, counts binary")
    marks = counted.repartition("range").sortWithinPartitions("range").mapInArrow(mark_slots(least), "range long, bits binary")
    size = (1 << RANGE_BITS) // 8
    slot_bits = bytearray(size << (SLOT_BITS - RANGE_BITS))
    for number, bits in marks.collect():
        slot_bits[number * size : (number + 1) * size] = bits
    ranges = max(MIN_RANGES, 4 * range_partitions(texts))
    shards = texts.mapInArrow(shard_sequences(bytes(slot_bits), ranges), "range long, lang string, phrases binary, counts binary")
    states = shards.repartition("range").sortWithinPartitions("range", "lang").mapInArrow(
        unite_shards(least), "lang string, phrase string, n long").checkpoint()
    return states.where("phrase != ''"), states.where("phrase = ''").select("lang", "n")


def _key(phrase: str | F.Column) -> F.Column:
    return F.concat_ws("\n", "lang", phrase)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur
    than their parts would by chance: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z.  Phrases have 2 to ``LONGEST`` words, don't cross
    ``.,;:!?`` or line ends, and occur ``a >= least`` times.  Cut in two, the
    parts occur ``l`` and ``r`` times; of all cuts the lowest score
    ``1000 * a * n / (l * r)`` counts, ``n`` being the words of the language.
    A phrase that never occurs outside one longer phrase is left out.  Null
    texts are empty, null languages are ``und``, other columns don't matter."""
    checkpoint_root(docs.sparkSession)
    states, totals = count_phrases(docs, least)
    n_states = states.count()
    words = F.split("phrase", " ")

    def part(start: int | F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    phrases = states.withColumn("words", words).withColumn("size", F.size("words")).where("size > 1")
    covered = phrases.where("size > 2").select(
        F.explode(F.array(_key(part(1, F.col("size") - 1)), _key(part(2, F.col("size") - 1)))).alias("key"), "n"
    ).groupBy("key").agg(F.max("n").alias("longer"))
    kept = lookup_join(phrases.withColumn("key", _key("phrase")), "key", covered, n_states, how="left").where(
        F.col("longer").isNull() | (F.col("longer") < F.col("n")))
    cuts = kept.select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _key(part(1, F.col("k")))).withColumn("right", _key(part(F.col("k") + 1, F.col("size") - F.col("k"))))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = lookup_join(cuts, side, states.select(_key("phrase").alias(side), F.col("n").alias(name)), n_states)
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    scored = lookup_join(cuts, "lang", totals, totals.count()).select(
        "*", (wide["a"] * wide["n"] * 1000).alias("above"), (wide["l"] * wide["r"]).alias("below")
    ).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):  # first within parts of a language
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
