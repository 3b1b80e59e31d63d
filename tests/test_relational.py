"""Generic relational steps on hand-built rows, including one group that
holds most of the rows, against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from lotwise.operators.relational import current_lines, latest_per_group, running_sum


def make_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    # One hot group (g=1) holds most rows; a few small groups, and rows with
    # a null group key, which must each total on their own.
    for i in range(3000):
        g = 1 if i % 10 else rng.choice([2, 3, 4, None])
        rows.append((g, rng.randint(0, 40), i, rng.randint(-5, 20)))
    return rows


def brute_running(rows):
    groups = defaultdict(list)
    for idx, (g, split, order, value) in enumerate(rows):
        groups[("null", idx) if g is None else g].append((split, order, value, g))
    out = []
    for members in groups.values():
        total = 0
        for split, order, value, g in sorted(members):
            total += value
            out.append((g, split, order, value, total))
    return sorted(out, key=str)


def test_running_sum_matches_python_with_a_hot_group(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "g int, split int, ord int, value int").repartition(7)
    got = running_sum(df, ["g"], "split", ["ord"], "value", "total")
    result = sorted(((r["g"], r["split"], r["ord"], r["value"], r["total"]) for r in got.collect()), key=str)
    assert result == brute_running(rows)


def test_running_sum_plan_splits_the_hot_group(spark, capsys):
    df = spark.createDataFrame(make_rows(), "g int, split int, ord int, value int")
    running_sum(df, ["g"], "split", ["ord"], "value", "total").explain()
    plan = capsys.readouterr().out
    # The row-level window is partitioned by the group and the split column,
    # and no Python runs in the plan.
    assert "Window" in plan and "split" in plan and "Python" not in plan


def test_latest_per_group_ranks_missing_values_lowest(spark):
    rows = [(1, 5, None), (1, 5, 20.0), (1, 4, 90.0), (2, None, 10.0), (3, 2, None), (3, 1, 5.0)]
    df = spark.createDataFrame(rows, "k int, start int, discount double")
    found = latest_per_group(df, ["k"], "start", "discount")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 20.0), (2, 10.0), (3, None)]
    assert "SortAggregate" not in found._jdf.queryExecution().toString()


def test_current_lines_drops_lines_whose_newest_version_fails_the_filter(spark):
    import datetime as dt

    t = [dt.datetime(2022, 7, 1, h) for h in range(4)]
    rows = [
        (1, t[0], "F", 5), (1, t[1], "F", 6),    # newest version paid: kept with 6
        (2, t[0], "F", 3), (2, t[2], "C", 3),    # corrected to another mode: dropped
        (3, t[3], "F", 1), (3, t[3], "F", 1),    # repeated copies count once
    ]
    df = spark.createDataFrame(rows, "line_id int, updated_at timestamp, payment_mode string, quantity int")
    got = sorted((r["line_id"], r["quantity"]) for r in
                 current_lines(df, F.col("payment_mode") == "F").collect())
    assert got == [(1, 6), (3, 1)]


def test_current_lines_are_dealt_over_all_shuffle_partitions(spark):
    at = "TIMESTAMP '2022-07-01 10:00:00'"
    df = spark.range(1000).selectExpr("id AS line_id", f"{at} AS updated_at", "id % 7 AS quantity")
    current = current_lines(df)
    assert len(current.collect()) == 1000
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan and "coalesced" not in plan
