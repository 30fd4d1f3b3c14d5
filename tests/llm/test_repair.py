import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from submetrics.llm import grammar, repair


def cheapest(turns):
    """Cost, letters and repaired turns by a search over single edits; turns are (role, fault)."""
    best, waiting = {}, [(0, "", 0, "", ())]
    while waiting:
        cost, edits, at, roles, kept = heapq.heappop(waiting)
        if (at, roles[-1:], bool(roles)) in best:
            continue
        best[at, roles[-1:], bool(roles)] = cost, edits, kept
        following = "a" if roles[-1:] == "u" else "u"
        name = {"a": "assistant", "u": "user"}[following]
        heapq.heappush(waiting, (cost + 2, edits + "I", at, roles + following, (*kept, (name, None))))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, roles, kept))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, roles + following, (*kept, (name, at))))
                if role[:1] == following or role[:1] == "s" and not roles:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, roles + role[0], (*kept, (role, at))))
    return min(best[len(turns), last, bool(last)] for last in ("", "a") if (len(turns), last, bool(last)) in best)


def by_hand(rows):
    """The expected report of one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, audit, kept = cheapest([(role, fault) for (_, role, _), fault in zip(rows, faults, strict=True)])
    text = "\n".join(f"{role}:{'' if at is None else rows[at][2]}" for role, at in kept)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def made_up(draw, turns):
    """Made-up turns with missing, repeated, cut and misplaced ones."""
    said = ["Yes.", "No!", "Why?", "Cut", " ", "", None, "Also this. ", "Étrange…", "Yes.", "Go on.\n", "Fine!"]
    rows = [(None if draw.random() < .05 else i + draw.choice([0, 0, 0, 1]),
             draw.choice(["system", *["user", "assistant"] * 6, "tool", None, ""]), draw.choice(said) if draw.random() < .5 else f"Turn {i}.")
            for i in range(turns)]
    # Turns with one number and role have no order of their own, so they stay equal.
    return [*{(turn, role or ""): (turn, role, text) for turn, role, text in rows}.values()]


@pytest.mark.parametrize("batch", [7, 10_000])
def test_reports_equal_a_search(spark, batch):
    draw = random.Random(3)
    conversations = {i: made_up(draw, draw.randint(1, 9)) for i in range(300)}
    conversations |= {300: made_up(draw, 60), None: [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Ho.")],
                      301: [(0, "user", "Same.")] * 40, 302: [(i, "user", "Same.") for i in range(40)]}
    rows = [(conv, *row, "x") for conv, turns in conversations.items() for row in turns]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, 999]], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {row.conv_id: tuple(row)[1:] for row in repair.report_repairs(frame, ids).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {conv: by_hand(turns) for conv, turns in conversations.items()}
    expected[999] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == expected


def test_repaired_turns_alternate(spark):
    draw = random.Random(4)
    rows = [(conv, *row) for conv in range(50) for row in made_up(draw, 8)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repair.apply_repairs(frame, repair.plan_repairs(frame)).toPandas().sort_values(["conv_id", "place"])
    for _, turns in repaired.groupby("conv_id"):
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role in turns["role"]))
        assert list(turns["place"]) == list(range(len(turns)))
    assert repair.report_repairs(frame.limit(0), frame.limit(0)).collect() == []


def test_long_sequences_share_rules():
    symbols = np.array([1, 2] * 20_000 + [8] + [1, 2, 2] * 5_000)
    rules = grammar.Grammar()
    (matrix,) = rules.solve(symbols, np.zeros(len(symbols), int))
    assert len(rules.matrices) < 100
    best = matrix[grammar.START, grammar.ASSISTANT]
    assert (best.cost, str(best.letters)) == (3 + 2 * 5_000, "K" * 40_000 + "D" + "KKIK" * 5_000)
