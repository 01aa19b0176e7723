"""Repair of conversations whose turns are missing, empty, repeated, cut short or given to the wrong speaker.

A well-formed conversation has at most one system turn, first, and then pairs of
a user turn and an assistant turn. The repair is the cheapest list of edits that
leads there. Conversations are dealt to partitions whole and sorted by turn, so
each is one stretch of a stream, however long. A pass from the last turn to the
first carries the cheapest remaining cost of every speaker state and notes the
best edit for each state in one byte beside the row; a second pass, from first to
last, follows these notes. Neither pass holds more than one Arrow batch: between
the two, Spark's sorter keeps the rows and spills them if need be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from jobwatch.llm.storage import extended

WHITE_SPACE = " \t\n\x0b\x0c\r"
EDITS = "DIKR"  # delete, insert, keep, change the role: in ASCII order, which settles ties
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_TURN_AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # what an inserted or changed turn is
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)


@cache
def edit_costs(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs before a turn, by speaker state, from the costs after it, and the best edit of each state.

    Costs are relative to the least one. That leaves a few hundred distinct
    arguments, so nearly every turn is answered from memory. The edits are two
    bits each, by state.
    """
    best: list[tuple[int, int]] = []
    for state in range(4):
        choices = [(DELETE_COST + after[state], EDITS.index("D"))]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST * (fault == "truncated")
            if initial in _FOLLOWS[state]:
                choices.append((extra + after[_FOLLOWS[state][initial]], EDITS.index("K")))
            choices.append((extra + ROLE_COST + after[_TURN_AFTER[state]], EDITS.index("R")))
        best.append(min(choices))
    for _ in range(3):  # an insertion leads to another state before the same turn
        best = [min(own, (INSERT_COST + best[_TURN_AFTER[state]][0], EDITS.index("I"))) for state, own in enumerate(best)]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), sum(edit << 2 * state for state, (_, edit) in enumerate(best))


def _with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from last to first, each with the best edits of all states."""
    current, costs = None, _END_COSTS
    for batch in batches:
        edits = []
        for conversation, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")), strict=True):
            if current is None or current[0] != conversation:
                current, costs = (conversation,), _END_COSTS
            costs, best = edit_costs(costs, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
            edits.append(best)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.int16())], [*batch.schema.names, "edits"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from first to last, with the edit made to each, and the inserted ones."""
    current, state, schema = None, START, None

    def inserted() -> tuple:
        nonlocal state
        state = _TURN_AFTER[state]
        return current[0], None, None, "", None, "I", _ROLE[state]

    def closing() -> list[tuple]:
        return [inserted() for _ in range({SYSTEM: 2, USER: 1}.get(state, 0))]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    for batch in batches:
        kept = [batch.schema.field(c) for c in ("conv_id", "turn", "role", "text", "fault")]
        schema = pa.schema([*(f.with_nullable(True) for f in kept), ("edit", pa.string()), ("new_role", pa.string())])
        rows: list[tuple] = []
        for *row, edits in zip(*(batch.column(f.name).to_pylist() for f in kept), batch.column("edits").to_pylist(), strict=True):
            if current is None or current[0] != row[0]:
                rows.extend(closing())
                current, state = (row[0],), START
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                rows.append(inserted())
            role = None
            if edit != "D":
                state = _FOLLOWS[state][row[2][0]] if edit == "K" else _TURN_AFTER[state]
                role = row[2] if edit == "K" else _ROLE[state]
            rows.append((*row, edit, role))
        if rows:
            yield as_batch(rows)
    if rows := closing():
        yield as_batch(rows)


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Every turn with its fault and the edit made to it, and the turns inserted.

    Columns: ``conv_id, turn, role, text`` as given; ``fault``: ``blank`` (no
    character but white space), ``duplicate`` (the same role and text came
    before), ``truncated`` (the last character is none of ``.!?``) or null, the
    first that applies; ``edit``: K keep, R change the role, D delete, I insert;
    and ``new_role``, null for deleted turns. Inserted turns are empty.
    Other columns are left out.

    The edits are the cheapest that leave an optional system turn and then
    pairs of user and assistant turns, or nothing. A role is judged by its first
    letter. Keeping is free, changing a role costs 1, deleting 2 and inserting 5;
    a truncated turn that stays costs 5 more; blank and duplicate ones must go. Of equally cheap
    lists of edits, the first in ASCII order is taken.

    Turns are taken in ascending order, nulls first, and those with an equal
    number by role and text. Null roles and texts count as one space; turns without a conversation
    form one of their own. Each partition of the result holds whole
    conversations, their turns in order.
    """
    def or_space(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(" "))

    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), or_space(role).alias("role"),
                        or_space(text).alias("text")).repartition("conv_id")
    alike = Window.partitionBy("conv_id").orderBy("role", "text", F.col("turn").asc_nulls_first())
    again = (F.lag("role").over(alike) == F.col("role")) & (F.lag("text").over(alike) == F.col("text"))
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(shown == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = rows.withColumn("again", F.coalesce(again, F.lit(False))).withColumn("fault", fault)
    backwards = [F.col("turn").desc_nulls_last(), *(F.col(c).desc() for c in ("role", "text", "again"))]
    forwards = [F.col("turn").asc_nulls_first(), "role", "text", "again"]
    noted = rows.sortWithinPartitions("conv_id", *backwards).mapInArrow(_with_edits, extended(rows.schema, "edits short"))
    kept = [StructField(f.name, f.dataType) for f in rows.schema if f.name != "again"]
    return (noted.sortWithinPartitions("conv_id", *forwards)
            .mapInArrow(_follow, extended(StructType(kept), "edit string, new_role string")))


class _Report:
    """Running totals of one conversation's turns."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.turns, self.first, self.last = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
        self.illegal = self.cost = 0
        self.initial: str | None = None
        self.audit, self.repaired, self.separator = bytearray(), sha256(), ""

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {"D": DELETE_COST, "I": INSERT_COST, "R": ROLE_COST, "K": 0}[edit]
        if edit != "D":
            self.repaired.update(f"{self.separator}{new_role}:{text}".encode())
            self.separator = "\n"
            self.cost += TRUNCATED_COST * (fault == "truncated")
        if edit == "I":
            return
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"],
                self.illegal, self.cost, self.audit.decode(), self.repaired.hexdigest())


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repaired_turns``, whose order of rows it relies on.

    ``gaps``: turn numbers missing between the lowest and the highest; the
    number of ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal``:
    neighbours among the given turns whose roles may not follow each other;
    ``cost`` and ``audit``, the edits and their cost; and ``repaired_sha256``
    of the repaired conversation, ``role:text`` a line.
    """
    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    schema = extended(StructType([repaired.schema["conv_id"]]), fields)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, done, types = None, [], []
        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, *[pa.string()] * 2]
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if report is None or report.conversation != conversation:
                    done += [report.row()] if report else []
                    report = _Report(conversation)
                report.add(*turn)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types, strict=True)], schema.names)
                done = []
        if report:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(report.row(), types, strict=True)], schema.names)

    return repaired.mapInArrow(reports, schema)
