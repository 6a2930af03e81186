"""Conversations brought into shape by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Each turn is kept, given another role or deleted, and empty turns
may be inserted. Blank and repeated turns must go; a turn that breaks off costs extra if it
stays.

All choices are one shortest path whose lengths are integers. The high digits of a length
are the edits' cost. The low digits, of fixed number, are the edits' letters from the first
on, with zeros where the path is over. So the least integer is the cheapest repair and, among those, the
one whose letters come first in the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5
# The letters' digits follow the alphabet; 0 ends the row of edits.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
_DIGIT = 3

# What stands before a turn: nothing, the system turn, a user's turn, an assistant's turn.
# For each, the initials that may follow and what then stands before the next turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

_INK = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
_LEGAL = {"su", "ua", "au"}


class Turn(NamedTuple):
    """A turn's role and text, and its first fault: blank, duplicate, truncated or none."""

    role: str
    text: str
    fault: str


def find_faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """The turns (role, text) of one conversation with their faults."""
    seen: set[tuple[str, str]] = set()
    turns = []
    for role, text in rows:
        last = _LAST.search(text[-64:]) or _LAST.search(text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last[1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append(Turn(role, text, fault))
    return turns


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the best repair."""
    # At most two turns are inserted at one place: more would be a pair that can be left out.
    digits = _DIGIT * (3 * len(turns) + 2)
    low, top = (1 << digits) - 1, digits - _DIGIT
    never = 1 << digits + 64

    def edit(letter: int, cost: int, rest: int) -> int:
        """The path ``rest`` with one more edit before it."""
        return (rest >> digits) + cost << digits | letter << top | (rest & low) >> _DIGIT

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(here, *(edit(INSERT, INSERT_COST, best[then]) for initial, then in NEXT[state].items() if initial in ROLES)) for state, here in enumerate(best)]
        return best

    best = with_inserts([0 if state in COMPLETE else never for state in range(len(NEXT))])
    for turn in reversed(turns):
        after, best = best, []
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        for state, follows in enumerate(NEXT):
            ways = [edit(DELETE, DELETE_COST, after[state])]
            if turn.fault not in ("blank", "duplicate"):
                ways += [edit(KEEP, KEEP_COST + extra, after[then]) for initial, then in follows.items() if initial == turn.role[:1]]
                ways += [edit(REROLE, REROLE_COST + extra, after[then]) for initial, then in follows.items() if initial in ROLES]
            best.append(min(ways))
        best = with_inserts(best)
    letters = (best[0] >> at & 7 for at in range(top, -1, -_DIGIT))
    return best[0] >> digits, "".join(LETTERS[x] for x in letters if x)


def apply_edits(turns: list[Turn], audit: str) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    rest, state, done = iter(turns), 0, []
    for letter in audit:
        turn = next(rest) if letter != "I" else Turn("", "", "")
        if letter == "D":
            continue
        initial = turn.role[0] if letter == "K" else next(x for x in NEXT[state] if x in ROLES)
        done.append((turn.role if letter == "K" else ROLES[initial], turn.text))
        state = NEXT[state][initial]
    return done


def _repaired(rows: list[tuple[int | None, int | None, str, str]]) -> tuple:
    """The output values of one conversation, given its rows in order."""
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    turns = find_faults([(role, text) for _, _, role, text in rows])
    faults = Counter(t.fault for t in turns)
    illegal = sum(a.role[:1] + b.role[:1] not in _LEGAL for a, b in pairwise(turns))
    cost, audit = cheapest_edits(turns)
    text = "\n".join(f"{role}:{text}" for role, text in apply_edits(turns, audit))
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, text


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_FIELDS = (*_COUNTS, "audit", "repaired")
_TYPES = (*[pa.int64()] * (1 + len(_COUNTS)), pa.string(), pa.string())
OUTPUT_ROWS = 256


def repair_conversations(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """Repair every conversation of ``listed`` (conv_id) whose rows are in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (turns with that as their first fault),
    illegal (neighbours whose roles may not follow each other), cost, audit (a letter
    for each edit: K keep, R rerole, D delete, I insert) and repaired ("role:text" lines).

    Turns are taken in order (nulls first, then by role and text). Null roles and texts are
    empty, and a turn without a role can be reroled or deleted only. Rows that repeat are duplicates. A conversation without rows has
    zeros and empty texts; rows of conversations that are not listed are left out. Edits at the end
    decide those at the beginning, so a conversation is repaired in one task, one conversation at a time.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((conv_id, *_repaired(list(group))) for conv_id, group in groupby(rows, itemgetter(0)))
        while some := list(islice(found, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), _TYPES)], ["conv_id", *_FIELDS])

    empty = F.lit("")
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, " + ", ".join(f"{x} long" for x in _COUNTS) + ", audit string, repaired string"
    found = ordered.mapInArrow(repair, schema).withColumnRenamed("conv_id", "found_id")
    joined = listed.select("conv_id").distinct().join(found, F.expr("conv_id <=> found_id"), "left")
    return joined.select("conv_id", *[F.coalesce(x, F.lit(0)).alias(x) for x in _COUNTS], *[F.coalesce(x, empty).alias(x) for x in ("audit", "repaired")])
