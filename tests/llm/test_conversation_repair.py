"""Repaired conversations, compared with a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from graphloom.llm import conversation_repair
from graphloom.llm.conversation_repair import report

SPACE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    """(initial, fault) of each turn, faults by name."""
    seen, out = set(), []
    for _, role, text in turns:
        plain = text.rstrip(SPACE)
        fault = "blank" if not plain else "duplicate" if (role, text) in seen else "" if plain[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role[:1], fault))
    return out


def cheapest(turns):
    """The least (cost, edits, repaired lines) over every sequence of edits
    with at most three inserted turns in a row."""
    marks = faults_of(turns)

    @cache
    def best(i, roles, inserted):
        found = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, "", ()))

        def add(cost, edit, role, text, j):
            new = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", new):
                # older pairs don't matter: keep the state short
                new = re.sub("^(s?)(ua)+(?=ua)", r"\1", new)
                rest = best(j, new, inserted + 1 if edit == "I" else 0)
                if rest:
                    line = () if edit == "D" else (f"{role}:{text}",)
                    found.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                add(5, "I", role, "", i)
        if i < len(turns):
            _, role, text = turns[i]
            fault = marks[i][1]
            add(2, "D", "", "", i + 1)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role[:1] in ("s", "u", "a"):
                    add(extra, "K", role, text, i + 1)
                for new in ("user", "assistant"):
                    add(extra + 1, "R", new, text, i + 1)
        return min(found, default=None)

    return best(0, "", 0)


def expected(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    marks = faults_of(turns)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
    cost, audit, lines = cheapest(tuple(turns))
    counts = [sum(f == name for _, f in marks) for name in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("block", [1, 64])  # a block of one turn stores every cost vector
def test_repairs_are_the_first_of_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "MIN_BLOCK", block)
    rng = random.Random(block)
    # Short turns made up for the test, with nulls, repeats, gaps and unknown roles.
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "So. ", None]
    talks = {c: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", None]), rng.choice(texts))
                 for _ in range(rng.randrange(1, 9))] for c in range(150)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    rows = [(c, t, r, x, 1) for c, turns in talks.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pos int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*talks, 1 << 60]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in report(turns, ids).collect()}
    assert got.pop(1 << 60) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: expected(t) for c, t in talks.items()}


def test_long_conversation_and_empty_table(spark):
    turn = spark.range(20_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, if(id % 1000 = 7, '', '.')) AS text")
    row = report(turn, turn).first()
    assert (row.truncated, row.illegal, row.gaps, len(row.audit)) == (20, 0, 0, 20_000)
    assert report(turn.limit(0), turn.limit(0)).count() == 0
