"""As-of joins, outages and price responses against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotwise.operators.outcomes import outage_losses, price_response
from lotwise.operators.relational import as_of_join


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_as_of_join_finds_the_last_earlier_row(spark, width):
    """One key holds most rows; slices of any width give the same result."""
    rng = random.Random(1)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.randint(0, 100)) for i in range(600)]
    history = {(rng.choice([1, 2, None]), rng.randint(0, 100)): rng.choice([None, "a", "b", "c"]) for _ in range(60)}
    found = as_of_join(spark.createDataFrame(rows, "id int, k int, at int"),
                       spark.createDataFrame([(*k, v) for k, v in history.items()], "k int, since int, value string"),
                       ["k"], "at", "since", ["value"], lambda at: F.floor(at / width))
    expected = []
    for i, k, at in rows:
        earlier = [since for key, since in history if key == k and since <= at and k is not None]
        expected.append((i, k, at, history[k, max(earlier)] if earlier else None))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected


def test_a_hot_key_is_shared_by_tasks(spark):
    rows = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").alias("at"))
    history = rows.select("k", F.col("at").alias("since"), F.col("at").alias("value"))
    plan = as_of_join(rows, history, ["k"], "at", "since", ["value"], lambda at: F.floor(at / 10))
    windows = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "_slice" in windows.split("Window")[-1]
    assert all(r["value"] == r["at"] for r in plan.collect())


def test_outages_count_the_lines_of_every_stretch(spark):
    """Made-up outages and lines of which most are of one SKU; no task has to hold more than its part of them."""
    rng, hour, start = random.Random(5), dt.timedelta(hours=1), dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)
    lines = [(rng.choice([1, 1, 1, 2, None]), rng.choice([1, 1, None]), start + rng.randint(0, 200) * hour, rng.randint(1, 5)) for _ in range(800)]
    stretches = [(sku, 1, out, back) for sku in (1, 2, 3) for out, back in ((0, 5), (24, 72), (90, 91), (150, None))]
    times = [(sku, org, start + out * hour, back and start + back * hour) for sku, org, out, back in stretches]
    found = outage_losses(spark.createDataFrame(times, "sku long, org_id int, out_at timestamp, back_at timestamp"),
                          spark.createDataFrame(lines, "sku long, org_id int, placed_at timestamp, quantity long"))

    def sold(sku, org, first, last):
        return sum(n for s, o, at, n in lines if (s, o) == (sku, org) and first <= at and (last is None or at < last))

    expected = {(sku, i % 4): (sold(sku, org, out - 24 * hour, out), sold(sku, org, out, back)) for i, (sku, org, out, back) in enumerate(times)}
    ranked = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["out_at"]):
        ranked[r["sku"]].append((r["units_before"], r["units_during"]))
    assert {(sku, i): units for sku, all_units in ranked.items() for i, units in enumerate(all_units)} == expected
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_price_response_fits_all_days(spark):
    rng = random.Random(3)
    first, days = dt.date(2022, 6, 29), 28
    lines, promotions, prices, products = [], [], [], [(s, "1301" if s % 2 else "2001") for s in range(12)]
    sold, off = defaultdict(int), defaultdict(float)
    for sku in range(14):
        for org in (1, 2):
            prices.append((100 * sku + org, sku, org))
            for start in (3, 12) if sku % 3 else ():
                length, percent = rng.randint(1, 5), rng.choice([10.0, 20.0, 35.0])
                epoch = int(dt.datetime(2022, 6, 29, 5, tzinfo=dt.timezone.utc).timestamp()) + 86400 * start
                promotions.append((100 * sku + org, epoch, epoch + 86400 * length, percent, "active"))
                for d in range(start, start + length + 1):
                    off[sku, org, d] = max(off[sku, org, d], percent)
            for d in range(days):
                units = rng.randint(0, 3) + int(off[sku, org, d] / 10)
                sold[sku, org, d] = units
                lines.append((sku, org, first + dt.timedelta(d), units))
    lines.append((99, None, first, 5))
    found = {r["sku"]: r for r in price_response(
        spark.createDataFrame(lines, "sku long, org_id int, order_day date, quantity long"),
        spark.createDataFrame(promotions, "price_id long, start_epoch long, end_epoch long, discount_pct double, status string"),
        spark.createDataFrame(prices, "price_id long, sku long, org_id int"),
        spark.createDataFrame(products, "sku long, category_code string"), first, first + dt.timedelta(days - 1)).collect()}
    assert found.keys() == set(range(14))
    sums = defaultdict(lambda: [0.0, 0.0])
    for sku in range(14):
        department = dict(products).get(sku, "  ")[:2]
        for org in (1, 2):
            mean = sum(sold[sku, org, d] for d in range(days)) / days
            x, y = [off[sku, org, d] for d in range(days)], [sold[sku, org, d] / mean for d in range(days)]
            mx = sum(x) / days
            for key in (sku, department):
                sums[key][0] += sum((a - mx) * (b - 1) for a, b in zip(x, y))
                sums[key][1] += sum((a - mx) ** 2 for a in x)
    for sku, r in found.items():
        xy, xx = sums[sku]
        department = dict(products).get(sku, "  ")[:2]
        slope = sums[department][0] / sums[department][1]
        assert r["department_slope"] == pytest.approx(slope)
        if xx == 0:
            assert r["own_slope"] is None and r["response"] == pytest.approx(slope)
        else:
            assert r["own_slope"] == pytest.approx(xy / xx)
            assert min(xy / xx, slope) - 1e-9 <= r["response"] <= max(xy / xx, slope) + 1e-9
