"""Conversation structure repair: the cheapest edits that give a conversation its proper shape.

A proper conversation is empty, or an optional system turn and then user and assistant in turn,
ending with the assistant. Each turn is kept, given the role that fits, or deleted, and empty
turns may be inserted anywhere. Blank turns and repeats of an earlier one must go. What an edit
costs is in ``COSTS``; a turn that stays although its text breaks off costs ``TRUNCATED`` more.

The edits form a lattice: how many turns are dealt with, and what came last. Two searches by least
cost, one from the start and one from the end, meet in it. They go on until no crossing of equal
cost can be missing; of all cheapest repairs, the one whose edits spell the least word is taken.

Turns are ordered by number (nulls first), then role and text. Null roles and texts count as
empty. Rows without a conversation id form one conversation. Only marks of a few bytes per turn
go through Python; a conversation's texts meet in one row, as its repaired form requires.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.columns import let

COSTS = {"Delete": 4, "Insert": 3, "Keep": 0, "Rerole": 3}
TRUNCATED = 3
DELETE, INSERT, KEEP, REROLE = COSTS
BLANK, BROKEN, WHOLE, REPEAT = "btwr"
#: What came last: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: What may follow by its own role, and the one role that an inserted or changed turn takes.
FOLLOWS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
FITTING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<source:int,role:string>>"
#: Conversations up to this length are looked up if the same marks were seen before.
SHORT = 64

Step = tuple[str, int, tuple[int, int]]


def _onward(marks: str, at: tuple[int, int]) -> list[Step]:
    """The edits possible at a place of the lattice, by name, with their cost and where they lead."""
    done, last = at
    steps = [(INSERT, COSTS[INSERT], (done, FITTING[last]))]
    if 2 * done < len(marks):
        role, fault = marks[2 * done], marks[2 * done + 1]
        steps.append((DELETE, COSTS[DELETE], (done + 1, last)))
        if fault in (WHOLE, BROKEN):
            more = TRUNCATED if fault == BROKEN else 0
            steps.append((REROLE, COSTS[REROLE] + more, (done + 1, FITTING[last])))
            if ROLES.get(role) in FOLLOWS[last]:
                steps.append((KEEP, COSTS[KEEP] + more, (done + 1, ROLES[role])))
    return sorted(steps)


def _backward(marks: str, at: tuple[int, int]) -> list[Step]:
    """The edits that lead to a place, with their cost and where they start."""
    done, _ = at
    places = [(i, last) for i in (done - 1, done) if i >= 0 for last in FOLLOWS]
    return [(name, cost, place) for place in places for name, cost, to in _onward(marks, place) if to == at]


class _Search:
    """Places in order of their cost from one end of the lattice."""

    def __init__(self, ends: list[tuple[int, int]], marks: str, steps):
        self.marks, self.steps = marks, steps
        self.costs = dict.fromkeys(ends, 0)
        self.settled: dict[tuple[int, int], int] = {}
        self.heap = [(0, end) for end in ends]

    def least(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: _Search, best: float) -> float:
        """Take the next place; the cost of the best crossing to the ``other`` search known now."""
        cost, place = heappop(self.heap)
        self.settled[place] = cost
        best = min(best, cost + other.costs.get(place, float("inf")))
        for _, more, to in self.steps(self.marks, place):
            if cost + more < self.costs.get(to, float("inf")):
                self.costs[to] = cost + more
                heappush(self.heap, (cost + more, to))
        return best


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and initials of the edits for the turns in ``marks``: for each the initial of its role and its fault."""
    end = len(marks) // 2
    there, back = _Search([(0, NOTHING)], marks, _onward), _Search([(end, NOTHING), (end, ASSISTANT)], marks, _backward)
    best = float("inf")
    for search, other in ((there, back), (back, there), (back, there)):
        search.least()
        best = search.settle(other, best)
    # A cheaper or equal crossing needs places that both searches have yet to settle.
    while there.least() + back.least() <= best:
        search, other = sorted((there, back), key=lambda s: (s.least(), len(s.settled)))
        best = search.settle(other, best)

    out, home = there.settled, back.settled
    on_best: set[tuple[int, int]] = set()

    def leads_on(place: tuple[int, int], more: int, to: tuple[int, int]) -> bool:
        if place in home:
            return to in home and more + home[to] == home[place]
        return out[place] + more + home[to] == best if to in home else to in on_best and out[place] + more == out[to]

    for place in reversed(out):
        if out[place] + home[place] == best if place in home else any(leads_on(place, more, to) for _, more, to in _onward(marks, place)):
            on_best.add(place)
    place, audit = (0, NOTHING), []
    while home.get(place) != 0 or place[0] < end:
        name, place = next((name, to) for name, more, to in _onward(marks, place) if leads_on(place, more, to))
        audit.append(name[0])
    return int(best), "".join(audit)


_known_edits = lru_cache(maxsize=20_000)(cheapest_edits)


def plan_repair(turns: list[str]) -> dict:
    """What ``PLAN`` says of a conversation. Each turn is given as the initial of its role, its fault and its digest."""
    seen, marks = set(), []
    for turn in turns:
        role, fault, digest = turn[0], turn[1], turn[2:]
        marks.append(role + (REPEAT if fault != BLANK and digest in seen else fault))
        seen.add(digest)
    faults, roles = [m[1] for m in marks], [m[0] for m in marks]
    cost, audit = (_known_edits if len(marks) <= SHORT else cheapest_edits)("".join(marks))
    repaired, source, last = [], 0, NOTHING
    for edit in audit:
        if edit != DELETE[0]:
            last = ROLES[roles[source]] if edit == KEEP[0] else FITTING[last]
            role = None if edit == KEEP[0] else "user" if last == USER else "assistant"
            repaired.append({"source": None if edit == INSERT[0] else source, "role": role})
        source += edit != INSERT[0]
    return {"blank": faults.count(BLANK), "duplicate": faults.count(REPEAT), "truncated": faults.count(BROKEN),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit, "turns": repaired}


def _plan(marks: Column) -> Column:
    turn = pa.struct([("source", pa.int32()), ("role", pa.string())])
    kind = pa.struct([*((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("turns", pa.list_(turn))])

    @F.arrow_udf(PLAN)
    def of(marks: pa.Array) -> pa.Array:
        return pa.array([plan_repair(turns) for turns in marks.to_pylist()], kind)

    return of(marks)


def _mark(role: Column, text: Column) -> Column:
    initial = F.when(F.substring(role, 1, 1).isin(*ROLES), F.substring(role, 1, 1)).otherwise("?")
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), WHOLE).otherwise(BROKEN))
    return F.concat(initial, fault, F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation with its repaired ``turns`` (role and text), the faults it had, and the
    ``cost`` and initials (``audit``) of the edits.

    A turn has one fault at most: ``blank``, else ``duplicate`` (role and text as in an earlier
    one), else ``truncated`` (no mark of a sentence's end at its end). ``gaps`` counts missing turn
    numbers, ``illegal`` the neighbours that may not follow each other.
    """
    who, said = F.coalesce(F.col(role).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    one = F.struct(F.col(turn).cast("long").alias("turn"), who.alias("role"), said.alias("text"), _mark(who, said).alias("mark"))
    talks = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    gaps = let(numbers, lambda n: F.coalesce(F.array_max(n) - F.array_min(n) + 1 - F.size(n), F.lit(0)))
    planned = talks.select(conversation, "turns", gaps.cast("long").alias("gaps"), _plan(F.col("turns.mark")).alias("plan"))
    repaired = F.transform("plan.turns", lambda t: F.struct(
        F.coalesce(t["role"], F.get("turns", t["source"])["role"]).alias("role"),
        F.coalesce(F.get("turns", t["source"])["text"], F.lit("")).alias("text")))
    return planned.select(conversation, "gaps", *(f"plan.{n}" for n in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")),
                          repaired.alias("turns"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns of every conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("turns")
