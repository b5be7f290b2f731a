"""Repair the order of turns in conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and assistant turns
by turns.  Turns are kept, given another role, deleted or inserted.  While reading it, four
states are enough: nothing yet, after the system turn, after a user, after an assistant.

The cheapest edits are found by divide and conquer (Hirschberg).  The costs of reaching each
state from the front and from the back meet in the middle; the cheapest crossing parts the
conversation, and both halves are solved alike, so that no table of all turns is kept.
The first crossings lie between Spark's partitions.  Turns are sorted over all tasks without
regard to where a conversation ends, and each task sums up the pieces of the conversations
at its two ends, so that a very long conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from voltaic.session import materialize, ship_package

# States: nothing yet, after a system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# What inserted turns complete a conversation that ends in a state.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NEVER = 1 << 60
SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}

# Cost, and rank of the edits among those that lead to the other states, in ASCII order.
Front = list[tuple[int, int]]


class Turns(NamedTuple):
    """A run of turns that are equal but for their number; all after the first are repeats."""

    role: str
    usable: bool
    cut_short: bool
    repeats: int


def steps(turns: Turns) -> list[tuple[int, int, int, str]]:
    """The ways through a run: from state, to state, cost, edits (repeats follow as deletions)."""
    found = {(q, q): (DELETE, "D") for q in range(4)} if turns.usable else {(q, q): (0, "") for q in range(4)}
    if turns.usable:
        extra = CUT_SHORT if turns.cut_short else 0
        for q in range(4):
            for before, at in (("", q), ("I", NEXT[q])):
                cost, following = INSERT * len(before) + extra, NEXT[at]
                ways = [(following, cost + REROLE, before + "R")]
                if turns.role == {USER: "u", ASSISTANT: "a"}[following]:
                    ways.append((following, cost, before + "K"))
                if turns.role == "s" and at == START:
                    ways.append((SYSTEM, cost, before + "K"))
                for to, *way in ways:
                    found[q, to] = min(found.get((q, to), (NEVER, "")), tuple(way))
    return [(*ends, cost + DELETE * turns.repeats, edits) for ends, (cost, edits) in found.items()]


class Costs:
    """The steps of every kind of run, worked out once."""

    def __init__(self) -> None:
        self.known: dict[tuple, list] = {}

    def of(self, turns: Turns) -> list[tuple[int, int, int, str]]:
        if turns not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            self.known[turns] = steps(turns)
        return self.known[turns]

    def forward(self, runs: list[Turns], start: int) -> Front:
        """The cheapest way from a state to each state; of equal cost, the least edits."""
        front: Front = [(0, 0) if q == start else (NEVER, 0) for q in range(4)]
        for run in runs:
            best = [(NEVER, -1, "")] * 4
            for q, to, cost, edits in self.of(run):
                if front[q][0] < NEVER:
                    best[to] = min(best[to], (front[q][0] + cost, front[q][1], edits))
            order = sorted((b[1:] for b in best if b[0] < NEVER))
            front = [(b[0], order.index(b[1:])) if b[0] < NEVER else (NEVER, 0) for b in best]
        return front

    def backward(self, runs: list[Turns], behind: list[int]) -> list[int]:
        """The least cost from each state to the end, given that behind these runs."""
        for run in reversed(runs):
            before = [NEVER] * 4
            for q, to, cost, _ in self.of(run):
                before[q] = min(before[q], cost + behind[to])
            behind = before
        return behind

    def solve(self, runs: list[Turns], start: int, end: int) -> Iterator[str]:
        """The edits of each run on the cheapest way between two states."""
        if len(runs) == 1:
            yield min((cost, edits) for q, to, cost, edits in self.of(runs[0]) if (q, to) == (start, end))[1]
        elif runs:
            middle = len(runs) // 2
            back = self.backward(runs[middle:], [0 if q == end else NEVER for q in range(4)])
            crossing = cross(self.forward(runs[:middle], start), back)
            yield from self.solve(runs[:middle], start, crossing)
            yield from self.solve(runs[middle:], crossing, end)


def cross(front: Front, back: list[int]) -> int:
    """The state in which the cheapest way crosses, by the least edits before it."""
    return min(range(4), key=lambda q: (front[q][0] + back[q], front[q][1]))


TAIL = [INSERT * len(ENDING[q]) for q in range(4)]
RUNS = ["id", "turn", "role", "key", "usable", "cut_short", "copies", "repeats"]
PIECE = "part long, first boolean, last boolean, id string, costs array<long>, ranks array<long>, end_role string"


def _sorted_runs(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns without their texts, equal ones as one row, sorted over all partitions."""
    text = F.coalesce(text_col, F.lit(""))
    trimmed = F.rtrim(text, F.lit(SPACE))
    kept = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.md5(text).alias("key"), (trimmed != "").alias("usable"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut_short"),
    )
    runs = kept.groupBy("id", "turn", "role", "key", "usable", "cut_short").agg(F.count("*").alias("copies"))
    # A struct with a null counts as smaller than any other, as rows without a turn stand first.
    place = F.struct("turn")
    first = runs.groupBy("id", "role", "key").agg(F.min(place).alias("first"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("id", "role", "key")]
    again = ~F.col("r.turn").eqNullSafe(F.col("f.first.turn"))
    marked = runs.alias("r").join(first.alias("f"), same).select(
        "r.*", F.when(F.col("usable"), F.col("copies") - F.when(again, 0).otherwise(1)).otherwise(F.lit(0)).alias("repeats")
    )
    order = ["id", "turn", "role", "key"]
    placed = marked.select(*RUNS).repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(placed.withColumn("part", F.spark_partition_id().cast("long")))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return ((key, list(own)) for key, own in groupby(rows, itemgetter(0)))


def _as_runs(rows: list[tuple]) -> list[Turns]:
    """What counts of each row for the edits: blank turns can only go, as repeats."""
    return [
        Turns(role[:1], usable and repeats < copies, cut_short, repeats if usable else copies)
        for _, _, role, _, usable, cut_short, copies, repeats, _ in rows
    ]


def _pieces(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """What the first and the last conversation of a task cost from each state to each."""
    costs = Costs()

    def piece(rows: list[tuple], first: bool, last: bool) -> dict:
        fronts = [costs.forward(_as_runs(rows), q) for q in range(4)]
        return {
            "part": rows[0][-1], "first": first, "last": last, "id": repr(rows[0][0]), "costs": [c for f in fronts for c, _ in f],
            "ranks": [r for f in fronts for _, r in f], "end_role": rows[-1][2][:1],
        }

    found, latest = [], None
    for _, rows in _conversations(batches):
        if latest is None:
            found.append(piece(rows, True, False))
        latest = rows
    if latest is not None:
        if repr(latest[0][0]) == found[0]["id"]:
            found[0]["last"] = True
        else:
            found.append(piece(latest, False, True))
        yield from pa.Table.from_pylist(found, schema=schema).to_batches()


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(ddl))


class Edge(NamedTuple):
    """The states in which a piece of a conversation begins and ends, and the role before it."""

    start: int
    end: int | None
    role: str | None


def _edges(pieces: list) -> dict[tuple[int, str], Edge]:
    """The crossings of conversations that reach over partitions, by partition and id."""
    found = {}
    for _, group in groupby(sorted(pieces, key=lambda p: (p.part, not p.first)), key=lambda p: p.id):
        own = list(group)
        behind = [TAIL]
        for p in reversed(own[1:]):
            behind.append([min(p.costs[4 * q + to] + behind[-1][to] for to in range(4)) for q in range(4)])
        state, role = START, None
        for p, back in zip(own, reversed(behind), strict=True):
            front = list(zip(p.costs[4 * state :][:4], p.ranks[4 * state :][:4], strict=True))
            end = cross(front, back)
            found[p.part, p.id] = Edge(state, None if p is own[-1] else end, role)
            state, role = end, p.end_role
    return found


EDITS = "turn long, role string, key string, part long, place long, edit string, times long, new_role string, fault string, breaks long"


def repair_edits(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits of every conversation, in the order of ``part`` and ``place``.

    Each row is an edit made ``times`` times: K keeps a turn, R gives it ``new_role``, D
    deletes it and I inserts an empty one.  A new role costs 1, a deletion 2, an insertion 5,
    and a turn that stays though it breaks off in mid-sentence 5.  Of equally cheap edits the
    first in ASCII order are taken.  Turns are ordered by ``turn`` (nulls first), then by role
    and a digest of the text; ``key`` is that digest.

    ``fault`` is blank (no text), duplicate (role and text stood earlier) or truncated (no
    ``.!?`` at the end); the first two are always deleted.  ``breaks`` counts the turns whose
    role may not follow the one before, as they stood.  Null texts are blank, a null role is
    no role, rows without an id are one conversation.  No turns give no edits.
    """
    ship_package(turns.sparkSession)
    runs = _sorted_runs(turns, id_col, turn_col, role_col, text_col)
    pieces = runs.mapInArrow(partial(_pieces, schema=_arrow(PIECE)), PIECE).collect()  # two for each partition at most
    schema = f"id {runs.schema['id'].dataType.simpleString()}, {EDITS}"
    return runs.mapInArrow(partial(_edited, edges=_edges(pieces), schema=_arrow(schema)), schema).withColumnRenamed("id", id_col)


def _edited(batches: Iterator[pa.RecordBatch], edges: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    costs = Costs()
    out: list[tuple] = []
    for key, rows in _conversations(batches):
        out += _edits_of(rows, edges.get((rows[0][-1], repr(key)), Edge(START, None, None)), costs)
        if len(out) > 10_000:
            yield from _batches(out, schema)
            out = []
    if out:
        yield from _batches(out, schema)


def _batches(rows: list[tuple], schema: pa.Schema) -> list[pa.RecordBatch]:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.Table.from_arrays(columns, schema=schema).to_batches()


def _edits_of(rows: list[tuple], edge: Edge, costs: Costs) -> Iterator[tuple]:
    runs = _as_runs(rows)
    end = cross(costs.forward(runs, edge.start), TAIL) if edge.end is None else edge.end
    state, before, place = edge.start, edge.role, 0
    for row, run, edits in zip(rows, runs, costs.solve(runs, edge.start, end), strict=True):
        key, turn, role, digest, usable, cut_short, copies, _, part = row
        breaks = (before is not None and before + run.role not in LEGAL) + copies - 1
        before = run.role
        for edit in edits:
            new = role
            if edit != "D":
                state = SYSTEM if edit == "K" and run.role == "s" else NEXT[state]
                new = role if edit == "K" else ROLE[state]
            fault = "truncated" if cut_short and edit != "I" else None
            yield key, turn, role, digest, part, place, edit, 1, new, fault, breaks if edit != "I" else 0
            place, breaks = place + 1, breaks if edit == "I" else 0
        if run.repeats:
            yield key, turn, role, digest, part, place, "D", run.repeats, role, "duplicate" if usable else "blank", breaks
            place += 1
    if edge.end is None:
        for _ in ENDING[end]:
            state = NEXT[state]
            yield rows[-1][0], None, None, None, part, place, "I", 1, ROLE[state], None, 0
            place += 1


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repaired_turns(
    turns: DataFrame, edits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The edits with the texts of the turns that they keep, null for the others."""
    text = F.coalesce(text_col, F.lit(""))
    texts = turns.select(
        F.col(id_col).alias("_id"), F.col(turn_col).cast("long").alias("_turn"), F.coalesce(role_col, F.lit("")).alias("_role"),
        F.md5(text).alias("_key"), text.alias("text"),
    ).dropDuplicates(["_id", "_turn", "_role", "_key"])
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in ((id_col, "_id"), ("turn", "_turn"), ("role", "_role"), ("key", "_key"))]
    return edits.join(texts, [*same, F.col("edit").isin("K", "R")], "left").select(*edits.columns, "text")


def repair_report(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for every conversation: its faults, the cheapest edits and a digest of the result.

    ``gaps`` counts the numbers missing between its turns, ``illegal`` the turns whose role may
    not follow the one before, ``audit`` holds the edits in order (see ``repair_edits``), and
    ``repaired_sha256`` is the digest of the repaired turns, each as ``role:text`` on a line.
    A conversation's turns pass through one task for the digest, but are never held together.
    """
    names = (id_col, turn_col, role_col, text_col)
    full = repaired_turns(turns, repair_edits(turns, *names), *names)
    ordered = full.select(id_col, "turn", "edit", "times", "new_role", "fault", "breaks", "text", "part", "place").repartition(
        id_col).sortWithinPartitions(id_col, "part", "place")
    schema = f"{id_col} {full.schema[id_col].dataType.simpleString()}, {REPORT}"
    return ordered.mapInArrow(partial(_reports, schema=_arrow(schema)), schema)


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, own in groupby(rows, itemgetter(0)):
        out.append((key, *_report(own)))
        if len(out) >= 1000:
            yield from _batches(out, schema)
            out = []
    if out:
        yield from _batches(out, schema)


def _report(rows: Iterator[tuple]) -> tuple:
    digest, audit, lines = hashlib.sha256(), io.StringIO(), 0
    count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = cost = numbers = 0
    lowest = latest = None
    for _, turn, edit, times, role, fault, breaks, text, _, _ in rows:
        audit.write(edit * times)
        illegal += breaks
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] * times
        if fault:
            count[fault] += times
            cost += CUT_SHORT if fault == "truncated" and edit != "D" else 0
        if edit != "D":
            digest.update(("\n" * (lines > 0) + f"{role}:{text or ''}").encode())
            lines += 1
        if turn is not None and turn != latest:
            lowest, latest, numbers = turn if lowest is None else lowest, turn, numbers + 1
    gaps = 0 if lowest is None else min(latest - lowest + 1 - numbers, 2**63 - 1)
    return gaps, *count.values(), illegal, cost, audit.getvalue(), digest.hexdigest()
