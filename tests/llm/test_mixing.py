"""Source mixes on small made-up sizes: targets, limits and reruns."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotwise.llm.mixing import fill_targets, mix_sources

#: ``part``, ``draw`` and ``target`` clash with names used inside the mix.
SCHEMA = "doc_id long, source string, words long, part int, draw string, target int"


def filled(sources, budget, epochs):
    """Targets by clamping one source after another."""
    targets, open_sources = {}, dict(sources)
    while open_sources:
        level = (budget - sum(targets.values())) / sum(w for _, w in open_sources.values())
        full = [s for s, (size, w) in open_sources.items() if level * w >= size * epochs]
        if not full:
            return targets | {s: level * w for s, (_, w) in open_sources.items()}
        for s in full:
            targets[s] = open_sources.pop(s)[0] * epochs
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0, 5.0])
def test_targets_stop_at_the_limit_and_share_the_excess(spark, share):
    rng = random.Random(3)
    sources = {f"s{i}": (rng.choice([0, 5, 100, 4000, 90_000]), rng.choice([1, 2, 5, 40])) for i in range(30)}
    rows = spark.createDataFrame([(s, n, float(w)) for s, (n, w) in sources.items()], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in fill_targets(rows, share, 2.0).collect()}
    expected = filled(sources, share * sum(n for n, _ in sources.values()), 2.0)
    assert found == pytest.approx(expected)


@pytest.fixture(scope="module")
def mixed(spark):
    """Three sources: many short documents, a few very long ones, and one without a name."""
    rng = random.Random(4)
    rows = [(i, "short", rng.randint(0, 60)) for i in range(30_000)]
    rows += [(i, "long", rng.choice([3, 40, 50_000, 90_000])) for i in range(40_000, 40_060)]
    rows += [(i, None, rng.randint(1, 300)) for i in range(50_000, 52_000)] + [(7, "short", 9)] * 20 + [(8, "short", None), (9, "unknown", 5)]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(5)
    weights = spark.createDataFrame([("short", 1), ("long", 3), (None, 1)], "source string, weight int")
    return docs, weights, lambda d, seed=0: mix_sources(d, weights, F.col("words"), 1.2, 2.0, seed)


def test_sources_come_near_their_targets(mixed):
    docs, _, mix = mixed
    rows = mix(docs).collect()
    assert len(rows) == docs.count()
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["repetitions"] <= 2
        taken[r["source"]] += r["size"] * r["repetitions"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = (r["target"], r["source_size"])
    for source, (target, size) in targets.items():
        assert sizes[source] == size
        assert abs(taken[source] - target) <= 0.005 * target, source
    assert taken["unknown"] == 0


def test_a_seed_decides_and_partitions_do_not(mixed):
    docs, _, mix = mixed

    def rows(*args):
        return sorted(map(str, mix(*args).collect()))

    first = rows(docs)
    assert first == rows(docs.repartition(2, "words"))
    assert first != rows(docs, 1)


def test_an_empty_table_gives_no_rows(mixed):
    docs, _, mix = mixed
    assert mix(docs.limit(0)).collect() == []
