"""Repair the structure of conversations by their cheapest edits.

A well-formed conversation is an optional system turn followed by pairs of a user
turn and an assistant turn.  Rows may be kept, given the other role, deleted, or
joined by inserted turns with an empty text.  A lattice has one node for every
number of rows used up and every role the repaired text may end in; edits lead from
node to node.  Two Dijkstra searches, one from each end, meet in it.

Rows of a conversation pass through one task in order, because the hash of the
repaired text needs them so.  They are searched ``SEGMENT`` rows at a time, once for
each role a segment may start and end in, and only the best repair for each role
carries over.  Beyond the rows of a segment nothing but the audits is held, however
long a conversation is.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.llm.tables import bounded_batches

DELETE, RENAME, INSERT, CUT_SHORT = 2, 1, 5, 5
SEGMENT = 64
WHITE = "\x20\x09\x0a\x0b\x0c\x0d"

# What may follow in a repaired conversation, and where it leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
NEW_ROLE = {"u": "user", "a": "assistant"}

REPORT = {**dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "long"),
          "audit": "string", "repaired_sha256": "string"}


def edits_from(marks: str, row: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """``cost, initial, row, state`` of each edit at a node.

    A mark is ``x`` for a row that must go, else the initial of its role (``o`` for any
    other), in upper case if the text is cut short.
    """
    for initial in NEW_ROLE.keys() & NEXT[state].keys():
        yield INSERT, "I", row, NEXT[state][initial]
    if row < len(marks):
        yield DELETE, "D", row + 1, state
        if marks[row] != "x":
            extra = CUT_SHORT if marks[row].isupper() else 0
            for initial, after in NEXT[state].items():
                if initial == marks[row].lower():
                    yield extra, "K", row + 1, after
                elif initial in NEW_ROLE:
                    yield extra + RENAME, "R", row + 1, after


def edits_into(marks: str, row: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    for before in (row - 1, row):
        for origin in NEXT if before >= 0 else ():
            yield from ((cost, edit, before, origin) for cost, edit, *end in edits_from(marks, before, origin)
                        if end == [row, state])


@lru_cache(1 << 16)
def cheapest_edits(marks: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from state ``start`` before the
    marked rows to state ``end`` after them, the ASCII-least if several cost the same.

    Both searches settle nodes by cost, then by rows passed, so a node has its final
    audit when it is settled.  They go on until no path as cheap as the best one found
    can be open; that path is among those that cross where both have been.
    """
    found = [{(0, start): (0, "")}, {(len(marks), end): (0, "")}]
    heaps = [[(0, 0, 0, start)], [(0, 0, len(marks), end)]]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        cost, passed, row, state = heapq.heappop(heaps[side])
        known, audit = found[side][row, state]
        if known < cost:
            continue
        for price, edit, *node in (edits_into if side else edits_from)(marks, row, state):
            node, label = tuple(node), (cost + price, edit + audit if side else audit + edit)
            if label < found[side].get(node, (best + 1,)):
                found[side][node] = label
                heapq.heappush(heaps[side], (label[0], passed + (node[0] != row), *node))
                if node in found[1 - side]:
                    best = min(best, label[0] + found[1 - side][node][0])
    crossings = found[0].keys() & found[1].keys()
    return min(((found[0][n][0] + found[1][n][0], found[0][n][1] + found[1][n][1]) for n in crossings), default=None)


def repaired_turns(rows: list[dict], edits: str, state: int) -> Iterator[str]:
    """``role:text`` of each turn that the edits leave."""
    rows = iter(rows)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit != "D":
            initial = role[0] if edit == "K" else "a" if state == USER else "u"
            state = NEXT[state][initial]
            yield f"{role if edit == 'K' else NEW_ROLE[initial]}:{text}"


def repair(rows: Iterator[dict]) -> dict:
    """The report on one conversation, whose rows come in order."""
    report = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    turns, first_turn, last_turn, last_role = 0, None, None, None
    best = {START: (0, "", hashlib.sha256())}
    while segment := list(itertools.islice(rows, SEGMENT)):
        marks = ""
        for row in segment:
            if row["turn"] is not None and row["turn"] != last_turn:
                turns, last_turn = turns + 1, row["turn"]
                first_turn = last_turn if first_turn is None else first_turn
            if row["fault"]:
                report[row["fault"]] += 1
            initial = row["role"][:1]
            report["illegal"] += last_role is not None and last_role + initial not in ("su", "ua", "au")
            last_role = initial
            mark = initial if initial in ("s", "u", "a") else "o"
            marks += {"": mark, "truncated": mark.upper()}.get(row["fault"], "x")
        texts = [(row["role"], row["text"]) for row in segment]
        after = {}
        for end in NEXT:
            ways = [(cost + more[0], audit + more[1], start) for start, (cost, audit, _) in best.items()
                    if (more := cheapest_edits(marks, start, end))]
            if ways:
                cost, audit, start = min(ways)
                digest = best[start][2].copy()
                begun = bool(best[start][1].strip("D"))
                for turn in repaired_turns(texts, audit[len(best[start][1]):], start):
                    digest.update(("\n" * begun + turn).encode())
                    begun = True
                after[end] = (cost, audit, digest)
        best = after
    cost, audit, digest = min((best[end] for end in COMPLETE if end in best), key=lambda way: way[:2])
    gaps = last_turn - first_turn + 1 - turns if turns else 0
    return report | {"gaps": gaps, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Rows go by turn, nulls first, then by role and text; a null role or text is read as
    one space.  ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault: no
    text, the role and text of an earlier row, no final ``.``, ``!`` or ``?``.  ``illegal`` counts
    neighbours whose roles do not follow each other, ``gaps`` turn numbers left out.
    ``audit`` has the initial of each edit (keep, rename to the other role, delete, insert).
    With ``conversations``, there is one row for each ``conv_id`` in it; those without
    turns get zeros and the hash of an empty text.
    """
    rows = bounded_batches(turns).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(said_before, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        each = (row for batch in itertools.chain([first], batches) for row in batch.to_pylist())
        reports = ({"conv_id": conv_id} | repair(conversation)
                   for conv_id, conversation in itertools.groupby(each, key=lambda row: row["conv_id"]))
        text = ("audit", "repaired_sha256")
        types = pa.schema([first.schema.field("conv_id"), *((n, pa.string() if n in text else pa.int64()) for n in REPORT)])
        while part := list(itertools.islice(reports, 1000)):
            yield pa.RecordBatch.from_pylist(part, types)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    found = (rows.withColumn("fault", fault).repartition("conv_id")
             .sortWithinPartitions("conv_id", "turn", "role", "text")
             .mapInArrow(report, ", ".join([f"conv_id {id_type}", *(f"{name} {kind}" for name, kind in REPORT.items())])))
    if conversations is None:
        return found
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()
    without_turns = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"),
        *(F.coalesce(name, without_turns.get(name, F.lit(0).cast("long"))).alias(name) for name in REPORT))
