"""Benchmark search against a comparison of all texts, with made-up texts of many repeats."""

from __future__ import annotations

import random
import time

from lotwise.llm.decontamination import EDITS, Benchmark, find_benchmark_texts, plain


def fewest_edits(pattern, text):
    """Edits between a pattern and its nearest stretch of a text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1:]
    return text


def test_every_passage_within_the_edits_is_found(spark):
    rng = random.Random(1)
    letters = "abcdefgh "
    items = [plain("".join(rng.choice(letters) for _ in range(n))) for n in (12, 20, 21, 22, 23, 40, 60, 90, 150)]
    items += ["-" * 40, "-" * 30 + "end", "ab" * 25, "=- " * 15 + "unit test", items[5]]
    docs = []
    for item in items:
        for edits in range(int(len(item) * EDITS) + 3):
            docs.append("".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) + " " + edited(rng, item, edits) + " tail")
    docs += ["-" * 500, "ab" * 200 + "-" * 33, "", None, "-" * 29 + "ent"]
    found = find_benchmark_texts(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                 spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    expected = {}
    for i, item in enumerate(items):
        for j, text in enumerate(docs):
            edits = fewest_edits(item, plain(text))
            if edits <= int(len(item) * EDITS):
                expected[j, i] = edits
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found} == expected


def test_long_runs_of_one_character_end_soon():
    search = Benchmark([(1, "-" * 200), (2, "-" * 390 + "!"), (3, "the quick brown fox " * 3)])
    start = time.monotonic()
    assert [hit[0] for hit in search.find("-" * 1_000_000)] == [1, 2]
    assert time.monotonic() - start < 60
