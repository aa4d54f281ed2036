"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Finding the cheapest edits is a deduction: an item says that the
rows so far are repaired and who spoke last, and each edit deduces another item at a
cost. Knuth's generalisation of Dijkstra's algorithm takes items from an agenda in the
order of (cost, edits so far), so the first complete conversation that comes up is the
cheapest, and the first in ASCII order among equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import ship_package

WHITE_SPACE = " \t\n\v\f\r"
#: Who may speak after whom, by initials; "" is the beginning.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Longer conversations are solved in blocks of so many rows, so that the edits compared stay short.
BLOCK = 500
#: Repaired conversations are handed back in batches of about this many characters.
BATCH_CHARS = 4_000_000

#: (cost, edits, rows used, who spoke last)
Step = tuple[int, str, int, str]


def _lightest(size: int, start: str, ends: tuple[str, ...], steps: Callable[[int, str], Iterable[Step]]) -> Iterator[tuple[int, str, str]]:
    """(cost, edits, who spoke last) of each way to the end, cheapest first."""
    agenda, done = [(0, "", 0, start)], set()
    while agenda:
        cost, edits, at, last = heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == size and last in ends:
            yield cost, edits, last
        for more, edit, used, speaker in steps(at, last):
            if (at + used, speaker) not in done:
                heappush(agenda, (cost + more, edits + edit, at + used, speaker))


def cheapest_edits(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole by initial) for rows of (role initial, must go, truncated)."""

    def edit(at: int, last: str) -> Iterator[Step]:
        for speaker in NEXT[last]:
            if speaker in ROLES:
                yield INSERT, "I", 0, speaker
        if at < len(rows):
            initial, must_go, truncated = rows[at]
            yield DELETE, "D", 1, last
            if not must_go:
                for speaker in NEXT[last]:
                    if speaker == initial:
                        yield TRUNCATED * truncated, "K", 1, speaker
                    elif speaker in ROLES:
                        yield REROLE + TRUNCATED * truncated, "R", 1, speaker

    if len(rows) <= BLOCK:
        cost, edits, _ = next(_lightest(len(rows), "", ("", "a"), edit))
        return cost, edits

    @cache
    def through(block: int, last: str) -> list[Step]:
        first = block * BLOCK
        size = min(BLOCK, len(rows) - first)

        def inside(at: int, speaker: str) -> Iterator[Step]:
            return (step for step in edit(first + at, speaker) if at + step[2] <= size)

        return [(cost, edits, 1, speaker) for cost, edits, speaker in _lightest(size, last, tuple(NEXT), inside)]

    blocks = -(-len(rows) // BLOCK)
    cost, edits, _ = next(_lightest(blocks, "", ("", "a"), lambda at, last: through(at, last) if at < blocks else ()))
    return cost, edits


def _repaired(rows: list[tuple], edits: str) -> list[dict]:
    """The turns that ``edits`` make of (role, text) rows."""
    turns, last, left = [], "", iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        turns.append({"role": role, "text": text})
        last = role[0]
    return turns


def _examined(key, rows: list[tuple]) -> dict:
    """The result row of one conversation, whose rows are (key, turn, role, text) in order."""
    rows = [row[1:] for row in rows if row[1:] != (None, None, None)]
    said = [(role or "", text or "") for _, role, text in rows]
    faults, seen, checked = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for role, text in said:
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        checked.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    order = [role[:1] for role, _ in said]
    cost, edits = cheapest_edits(checked)
    return {
        "key": key,
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(order, order[1:], strict=False)),
        "cost": cost,
        "audit": edits,
        "turns": _repaired(said, edits),
    }


def repair_conversations(spark: SparkSession, rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults of every conversation, and its turns after the cheapest repair.

    ``rows`` has the columns ``key``, ``turn`` (a whole number), ``role`` and ``text``;
    others are ignored. Rows are taken by turn, nulls first, then by role and text. A row
    is blank if its text has no character but white space, duplicate if its role and text
    came before, truncated if it does not end in ``.``, ``!`` or ``?``; only its first
    fault counts. Blank and duplicate rows must go. Null roles and texts count as empty.
    A row with neither turn, role nor text only names its conversation.

    Returns ``key``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that may not follow
    each other), ``cost``, ``audit`` (the initials of the edits in order) and ``turns``
    (array of role and text). Rows stream through sorted; a task holds one conversation.
    """
    schema = StructType.fromDDL(
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, turns array<struct<role:string,text:string>>"
    )
    given = rows.select(rows[key].alias("key"), rows["turn"].cast("bigint"), rows["role"].cast("string"), rows["text"].cast("string"))
    schema = StructType([given.schema["key"], *schema.fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        found, chars = [], 0
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for name, group in groupby(stream, itemgetter(0)):
            found.append(_examined(name, list(group)))
            chars += 100 + sum(len(turn["text"]) for turn in found[-1]["turns"])
            if chars > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(found, schema=arrow)
                found, chars = [], 0
        yield pa.RecordBatch.from_pylist(found, schema=arrow)

    ship_package(spark)
    return given.repartition("key").sortWithinPartitions("key", "turn", "role", "text").mapInArrow(run, schema).withColumnRenamed("key", key)
