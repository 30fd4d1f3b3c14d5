"""Repair of damaged conversations with the fewest edits.

A repaired conversation has an optional system turn, then user and assistant turns in
alternation, ending with an assistant turn. Blank and repeated turns are deleted; beyond
that, turns are deleted, given another role, or inserted empty, at the least total cost.

Turns are reduced to role and fault symbols, dealt over the cluster in order, so that a
very long conversation is spread over many tasks. Each task solves its stretches with the
shared rules of :mod:`submetrics.llm.grammar`; the transfer matrices of a conversation's
stretches are then multiplied, and its texts are edited in one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from submetrics.llm.grammar import ASSISTANT, FOLLOWING, MUST_GO, ROLES, START, SYSTEM, USER, Grammar, finish
from submetrics.llm.hotkeys import join_facts
from submetrics.sources.storage import reliable_checkpoint

_ORDER = ["conv_id", "turn", "role", "key"]
_LEGAL = {(0, 1), (1, 2), (2, 1)}
_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_STRETCH = ("conv_id long, task int, number int, blank long, duplicate long, truncated long, illegal long, turns long, "
            "first_turn long, last_turn long, first_role int, last_role int, "
            "ways array<struct<start: int, end: int, cost: long, edits: string>>")
OUTPUT_BYTES = 8_000_000


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with missing roles and texts empty, and a ``key`` that equal turns of a conversation share."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    key = F.md5(F.concat(conv, F.lit(":"), F.length(role).cast("string"), F.lit(":"), role, text))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), key.alias("key"))


def _faults(turns: DataFrame) -> DataFrame:
    """One narrow row for equal turns in one place: how many, and whether the text is blank, new and unfinished."""
    visible = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    rows = reliable_checkpoint(
        turns.select(*_ORDER, (visible == "").alias("blank"), (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("truncated"))
        .groupBy(*_ORDER, "blank", "truncated").agg(F.count("*").alias("repeats")))
    # Nulls come first, as they do in the order of turns.
    seen = rows.groupBy("key").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("places"))
    return (join_facts(rows, reliable_checkpoint(seen), "key", "places")
            .withColumn("new", F.col("turn").eqNullSafe(F.col("first.turn"))).drop("first", "places"))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and transfer matrix of each conversation's stretch in a batch of ordered turns."""
    grammar, task = Grammar(), TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        table = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        repeats = table["repeats"].to_numpy()
        row = np.repeat(np.arange(batch.num_rows), repeats)
        again = np.arange(len(row)) > (np.cumsum(repeats) - repeats)[row]
        blank, new, truncated = (table[name].to_numpy(zero_copy_only=False)[row] for name in ("blank", "new", "truncated"))
        duplicate = ~blank & (again | ~new)
        truncated = truncated & ~blank & ~duplicate
        names = table["role"].dictionary_encode()
        initial = np.array([ROLES.find(name[:1]) if name else -1 for name in names.dictionary.to_pylist()]) % 4
        role = initial[names.indices.to_numpy()][row]
        symbols = np.where(blank | duplicate, MUST_GO, role + 4 * truncated)

        conv, missing = table["conv_id"].fill_null(0).to_numpy()[row], table["conv_id"].is_null().to_numpy(zero_copy_only=False)[row]
        starts = np.concatenate([[True], (conv[1:] != conv[:-1]) | (missing[1:] != missing[:-1])])
        owner, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
        last = np.append(first[1:], len(row)) - 1
        legal = np.zeros((4, 4), bool)
        legal[tuple(zip(*_LEGAL, strict=True))] = True
        illegal = ~starts & ~legal[np.roll(role, 1), role]
        turn, timed = table["turn"].fill_null(0).to_numpy()[row], table["turn"].is_valid().to_numpy(zero_copy_only=False)[row]
        fresh = timed & (starts | (turn != np.roll(turn, 1)) | ~np.roll(timed, 1))
        # Nulls come first, so the last turn is the largest; the smallest is the first with a number.
        untimed = np.add.reduceat(~timed, first)
        smallest = np.minimum(first + untimed, last)

        ways = []
        for i, matrix in enumerate(grammar.solve(symbols, owner)):
            # Only the stretches at the edges of a batch can belong to a longer conversation.
            inner = 0 < i < len(first) - 1
            ways.append([{"start": start, "end": end, "cost": edits.cost, "edits": str(edits.letters)}
                         for (start, end), edits in matrix.items() if not inner or start == START])
        sums = [pa.array(np.add.reduceat(flags.astype(np.int64), first)) for flags in (blank, duplicate, truncated, illegal, fresh)]
        yield pa.record_batch(
            [pa.array(conv[first], mask=missing[first]), pa.array(np.full(len(first), task, np.int32)),
             pa.array(np.full(len(first), number, np.int32)), *sums,
             pa.array(turn[smallest], mask=~timed[smallest]), pa.array(turn[last], mask=~timed[last]),
             pa.array(role[first].astype(np.int32)), pa.array(role[last].astype(np.int32)),
             pa.array(ways, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))],
            names=[part.split()[0] for part in _STRETCH.split(", ")[:12]] + ["ways"])


class _Plan:
    """A conversation's stretches so far."""

    def __init__(self):
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.turns, self.first_turn, self.last_turn, self.last_role = 0, None, None, None
        self.ways = {START: (0, "")}

    def add(self, part: dict) -> None:
        for name in _COUNTS:
            self.counts[name] += part[name]
        if self.last_role is not None and (self.last_role, part["first_role"]) not in _LEGAL:
            self.counts["illegal"] += 1
        self.last_role = part["last_role"]
        if part["last_turn"] is not None:
            self.turns += part["turns"] - (part["first_turn"] == self.last_turn)
            self.first_turn = part["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = part["last_turn"]
        ways: dict[int, tuple[int, str]] = {}
        for way in part["ways"]:
            if way["start"] in self.ways:
                cost, edits = self.ways[way["start"]]
                found = (cost + way["cost"], edits + way["edits"])
                ways[way["end"]] = min(ways.get(way["end"], found), found)
        self.ways = ways

    def row(self) -> dict:
        cost, audit = finish(self.ways)
        gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": audit}


_PLAN = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
                   ("cost", pa.int64()), ("audit", pa.string())])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if current is None or current[0] != part["conv_id"]:
                if current:
                    done.append({"conv_id": current[0], **current[1].row()})
                current = (part["conv_id"], _Plan())
            current[1].add(part)
        yield pa.RecordBatch.from_pylist(done, _PLAN)
    if current:
        yield pa.RecordBatch.from_pylist([{"conv_id": current[0], **current[1].row()}], _PLAN)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of every conversation, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns without a number come
    first, and those with equal numbers are ordered by role. ``gaps`` counts the missing
    turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault; ``illegal`` counts neighbours whose roles may not follow each other. ``cost``
    and ``audit`` give the repair, one letter per edit (D delete, I insert, K keep, R change
    the role); of equally cheap repairs, the one whose letters come first is taken. Null
    roles and texts are empty; rows without ``conv_id`` form one conversation. Other
    columns are not read. An empty table gives no rows. The letters of one conversation
    must fit in a row.
    """
    solved = (_faults(_keyed(turns)).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
              .mapInArrow(_solve, _STRETCH))
    return (solved.repartition("conv_id").sortWithinPartitions("conv_id", "task", "number")
            .mapInArrow(_merge, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                "cost long, audit string"))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns."""
    names = {USER: "user", ASSISTANT: "assistant"}
    audit, at, state, place = "", 0, START, 0
    rows, size = [], 0
    conv = None

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, place
        while at < len(audit) and audit[at] == "I":
            state = FOLLOWING[state]
            yield (conv, place, names[state], "", "I")
            at, place = at + 1, place + 1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((),) * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.record_batch([*map(pa.array, columns, kinds)], names=["conv_id", "place", "role", "text", "edit"])

    for batch in batches:
        for row_conv, is_turn, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if not is_turn:
                conv, audit, at, state, place = row_conv, text, 0, START, 0
                rows += inserted()
                continue
            letter, at = audit[at], at + 1
            if letter != "D":
                state = SYSTEM if letter == "K" and role[0] == ROLES[0] else FOLLOWING[state]
                rows.append((conv, place, role if letter == "K" else names[state], text, letter))
                place += 1
                size += len(text)
            rows += inserted()
            if size > OUTPUT_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        yield batch_of(rows)
        rows, size = [], 0


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text, edit), in order within each partition.

    ``plans`` comes from :func:`plan_repairs` on the same turns. A conversation is edited
    in one task, row by row, so its length does not matter to memory.
    """
    rows = _keyed(turns).select("conv_id", F.lit(True).alias("is_turn"), "role", "text", "turn", "key")
    edits = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                         F.lit(None).cast("long").alias("turn"), F.lit("").alias("key"))
    ordered = rows.unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "key")
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(
        _edit, "conv_id long, place long, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if place == 0:
                done += [current] if current else []
                current = (conv, hashlib.sha256())
            current[1].update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digests(done)
    yield _digests([current] if current else [])


def _digests(done: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([conv for conv, _ in done], pa.int64()), pa.array([sha.hexdigest() for _, sha in done], pa.string())],
                           names=["conv_id", "repaired_sha256"])


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation with ``repaired_sha256``, a digest of its repaired ``role:text`` lines.

    ``conversations`` names the conversations to report in its column ``conv_id``; one that
    has no turns left gets zeros, no edits and the digest of an empty text.
    """
    plans = reliable_checkpoint(plan_repairs(turns))
    digests = apply_repairs(turns, plans).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found = ids
    for part in (plans, digests):
        part = part.withColumnRenamed("conv_id", "_conv")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    numbers = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("gaps", *_COUNTS, "cost")]
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
