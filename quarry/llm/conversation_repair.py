"""Finds faults in stored conversations and repairs their structure.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Blank turns and repetitions of an earlier turn have to go; a turn
that breaks off may stay at a price.  The cheapest edits that lead to a sound
conversation are found by the search in :mod:`quarry.llm.survivors`.

Spark brings the turns of a conversation together and sorts them; tasks then read
them as a stream and hold only edits that later turns can still change.  A
conversation of any length passes through in constant memory as long as its edits
settle, which takes a few turns.

Defined results: turns are taken by number, those without a number first, and turns
of the same number by role and text.  A null text is blank, and a null role is one
that can't be kept.  Turns without a conversation id form one conversation.  An
empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.survivors import TurnRepair
from quarry.session import ship_package

SPACE = " \t\n\x0b\f\r"
LEGAL_PAIRS = frozenset(("su", "ua", "au"))
_BATCH_CHARS = 1 << 22  # a batch of edits is sent on when its texts reach this size
_EDITS = "turn long, edit string, role string, text string, cost int, fault string, illegal boolean"
_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def mark_faults(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and the first fault of every turn:
    blank, duplicate (its role and text occur earlier) or truncated (it does not end
    a sentence).  All turns of a conversation are in one partition."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault).drop("copy")


def _edits(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    repair, current, before = None, None, None
    rows: list[tuple] = []
    size = 0

    def send():
        nonlocal size
        columns = zip(*rows) if rows else [()] * len(schema)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)
        rows.clear()
        size = 0
        return batch

    def note(edits):
        nonlocal size
        for e in edits:
            turn, fault, illegal = e.source or (None, None, False)
            rows.append((current, turn, e.letter, e.role, e.text, e.cost, fault, illegal))
            size += 64 + len(e.text or "")

    for batch in batches:
        for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv != current:
                if repair:
                    note(repair.finish())
                repair, current, before = TurnRepair(), conv, None
            illegal = before is not None and before + role[:1] not in LEGAL_PAIRS
            note(repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated", (turn, fault, illegal)))
            before = role[:1]
            if size > _BATCH_CHARS:
                yield send()
    if repair:
        note(repair.finish())
    yield send()


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """The edits that repair each conversation, in order within a partition.

    One row per edit: the number of the turn, the edit (``K``eep, ``R``erole,
    ``D``elete, ``I``nsert), role and text afterwards (null if deleted), its cost, the
    turn's fault, and whether its role could not follow the one before."""
    ship_package(turns.sparkSession)
    rows = mark_faults(turns, conv_id)
    key = rows.schema["conv_id"].dataType.simpleString()
    ordered = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = f"conv_id {key}, {_EDITS}"
    arrow = _arrow_schema(schema)
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(lambda batches: _edits(batches, arrow), schema)


def repaired_turns(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """The repaired conversations: the turns that stay, with their final roles."""
    return repair_conversations(turns, conv_id).where("edit <> 'D'").select("conv_id", "turn", "role", "text")


def _arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


class _Report:
    """What one conversation's edits add up to."""

    def __init__(self):
        self.counts, self.turns, self.lowest, self.last = Counter(), 0, None, None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, turn, edit, role, text, cost, fault, illegal):
        self.counts.update({"cost": cost, fault: 1, "illegal": int(illegal)})
        if turn is not None and turn != self.last:  # numbers arrive in order
            self.lowest = turn if self.lowest is None else self.lowest
            self.turns, self.last = self.turns + 1, turn
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.lowest + 1 - self.turns if self.turns else 0
        c = self.counts
        return (gaps, c["blank"], c["duplicate"], c["truncated"], c["illegal"], c["cost"], "".join(self.audit), self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    report, current = None, None
    for batch in batches:
        done = []
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or conv != current:
                if report:
                    done.append((current, *report.row()))
                report, current = _Report(), conv
            report.add(*edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*done), schema)], schema=schema)
    if report:
        yield pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip((current, *report.row()), schema)], schema=schema)


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: numbers missing between
    the first and last turn, faults, roles out of place, cost, the edits' letters and
    the SHA-256 of the repaired turns, written ``role:text`` line by line."""
    key = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, {_REPORT}"
    arrow = _arrow_schema(schema)
    return edits.mapInArrow(lambda batches: _reports(batches, arrow), schema)
