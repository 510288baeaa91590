"""Repairs against an exhaustive search.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from kessan.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, fault string, cost int, wanted int"


def every_repair(rows: list[tuple], done: str = "", kept: tuple = (), cost: int = 0, limit: int = 99):
    """All ways to edit ``(role, text, must_go, cut_short)`` rows at up to ``limit``."""
    if cost > limit:
        return
    if not rows and re.fullmatch(r"(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in kept)):
        yield cost, done, kept
    for role in ("user", "assistant"):
        yield from every_repair(rows, done + "I", (*kept, (role, "")), cost + 5, limit)
    if rows:
        (role, text, must_go, cut_short), *rest = rows
        yield from every_repair(rest, done + "D", kept, cost + 2, limit)
        if not must_go:
            yield from every_repair(rest, done + "K", (*kept, (role, text)), cost + 5 * cut_short, limit)
            for new in ("user", "assistant"):
                yield from every_repair(rest, done + "R", (*kept, (new, text)), cost + 5 * cut_short + 1, limit)


def plain_report(rows: list[tuple]) -> tuple:
    """The report on ``(turn, role, text)`` rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults, marked = [], []
    for i, (_, role, text) in enumerate(rows):
        solid = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not solid else "duplicate" if (role, text) in [r[1:] for r in rows[:i]]
                 else "truncated" if solid[-1] not in ".!?" else "")
        faults.append(fault)
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, kept = min(every_repair(marked, limit=2 * len(rows)))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def test_repairs_match_exhaustive_search(spark):
    draw = random.Random(3)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "Why? ", "cut", "", " \t", None, "é☃."]
    talks = {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 7))]
             for i in range(150)}
    rows = [(i, *turn, "f", 1, 2) for i, talk in talks.items() for turn in talk]
    found = {r[0]: tuple(r)[1:] for r in cr.conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: plain_report(talk) for i, talk in talks.items()}


def test_long_conversations_are_repaired_in_segments(monkeypatch):
    draw = random.Random(4)
    talks = [[{"turn": i, "role": draw.choice(["system", "user", "assistant"]), "text": f"{i}.", "fault": draw.choice(["", "", "blank", "truncated"])}
              for i in range(40)] for _ in range(40)]
    whole = [cr.repair(iter(talk)) for talk in talks]
    monkeypatch.setattr(cr, "SEGMENT", 3)
    assert [cr.repair(iter(talk)) for talk in talks] == whole


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "", 0, 0), (1, 1, "assistant", "Hello.", "", 0, 0)], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (None,), (2,)], "conv_id long")
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in cr.conversation_repairs(turns, ids).collect()}
    empty = (0, "", hashlib.sha256(b"").hexdigest())
    assert found == {1: (0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()), 2: empty, None: empty}
    assert cr.conversation_repairs(turns.limit(0), ids.limit(0)).count() == 0
