"""Conversation repair against a search over all edits, on made-up damaged chats."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotwise.llm.conversation_repair import repair_conversations, repair_reports

#: ``block`` and ``kind`` clash with names used inside the repair.
SCHEMA = "conv_id long, turn long, role string, text string, block string, kind string"
SPACES = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Cost, letters and turns of the best repair, by Dijkstra's search."""
    queue, done = [(0, "", 0, "start", ())], set()
    while True:
        cost, audit, i, place, out = heapq.heappop(queue)
        if (i, place) in done:
            continue
        done.add((i, place))
        if i > len(rows):
            return cost, audit, out
        if i == len(rows) and place in ("start", "assistant"):
            heapq.heappush(queue, (cost, audit, i + 1, place, out))
        role = "assistant" if place == "user" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, role, (*out, (role, ""))))
        if i < len(rows):
            old, text, fault = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, place, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, role, (*out, (role, text))))
                if old[:1] == role[0]:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role, (*out, (old, text))))
                if old[:1] == "s" and place == "start":
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, "system", (*out, (old, text))))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, judged = set(), []
    for _, role, text in rows:
        body = text.strip(SPACES)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    faults = Counter(f for _, _, f in judged)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, out = cheapest(judged)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Is it?", "cut off", "", " \n", None, "Fine. ", "ça va", "x" * 50_000 + "."]
    out = {}
    for conv in range(150):
        out[conv] = [(rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "assistant", "system", "tool", "", None]), rng.choice(texts))
                     for _ in range(rng.randint(1, 9))]
    out[150] = [(i, rng.choice(["user", "assistant"]), f"{i % 180}{rng.choice('.,')}") for i in range(400)]
    out[151] = [(1, "user", "Same.")] * 30
    return out


@pytest.mark.parametrize("rows_per_batch", [4, 10_000])
def test_repairs_are_the_cheapest(spark, chats, rows_per_batch):
    """Small batches cut the conversations into many blocks."""
    table = spark.createDataFrame([(c, *r, "x", "y") for c, rows in chats.items() for r in rows], SCHEMA).repartition(6)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_per_batch)
    try:
        named = spark.createDataFrame([(c,) for c in [*chats, 999, 999]], "conv_id long")
        found = {r[0]: tuple(r)[1:] for r in repair_reports(repair_conversations(table), named).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found.keys() == chats.keys()
    for conv, rows in chats.items():
        assert found[conv] == expected(rows), conv


def test_repaired_turns_are_a_sound_conversation(spark, chats):
    table = spark.createDataFrame([(c, *r, "x", "y") for c, rows in chats.items() for r in rows], SCHEMA)
    edits = repair_conversations(table).orderBy("conv_id", "part", "block", "place").collect()
    roles = defaultdict(str)
    for e in edits:
        if e["edit"] != "D":
            roles[e["conv_id"]] += e["role"][0]
            assert e["text"] is not None
    for text in roles.values():
        pairs = text.removeprefix("s")
        assert pairs and pairs == "ua" * (len(pairs) // 2)
    assert np.isin([e["edit"] for e in edits], list("DIKR")).all()


def test_an_empty_table_gives_no_edits(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
