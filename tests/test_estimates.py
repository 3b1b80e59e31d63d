"""Sketch-based estimates and the demand model, checked against exact
values computed here from the collected source rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from lotwise.config import RunClock
from lotwise.plans import analytics
from tests.conftest import scale_dir
from tests.frames import close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark):
    folder = scale_dir(request.param)
    return folder, spark.read.parquet(f"{folder}/order_lines.parquet").collect()


def test_order_reach_within_error_bounds(spark, lines):
    folder, rows = lines
    today = RunClock.of(None).today
    first, last = today - dt.timedelta(days=28), today - dt.timedelta(days=1)
    newest = {}
    for r in rows:
        if r["line_id"] not in newest or r["updated_at"] > newest[r["line_id"]]["updated_at"]:
            newest[r["line_id"]] = r
    exact = defaultdict(set)
    for r in newest.values():
        if r["payment_mode"] == "F" and first <= r["order_day"] <= last:
            exact[(r["sku"], r["org_id"])].add(r["order_id"])
    got = {(r["sku"], r["org_id"]): r["orders_est"] for r in analytics.order_reach_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_skus_report_every_heavy_sku(spark, lines):
    folder, rows = lines
    counts = defaultdict(int)
    for r in rows:
        counts[r["sku"]] += 1
    share = {sku: n / len(rows) for sku, n in counts.items()}
    got = {r["sku"]: r["est_share"] for r in analytics.heavy_skus_approx(spark, folder).collect()}
    assert {s for s, v in share.items() if v >= 0.01} <= set(got)
    assert all(share[s] >= 0.009 for s in got)
    assert all(abs(got[s] - share[s]) <= 0.001 for s in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_doi_quantiles_within_rank_bounds(spark, scale):
    folder = scale_dir(scale)
    dept_of = {r["sku"]: (None if r["category_code"] is None else r["category_code"][:2])
               for r in spark.read.parquet(f"{folder}/products.parquet").collect()}
    groups = defaultdict(list)
    for r in analytics.org_days_of_inventory(spark, folder).collect():
        if r["doi"] is not None:
            groups[dept_of.get(r["sku"])].append(r["doi"])
    got = {r["department"]: r for r in analytics.doi_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        assert got[dept]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got[dept][col] in allowed, (dept, col)


def test_demand_model_beats_last_week_and_is_repeatable(spark):
    folder = scale_dir("sf0.01")
    week = dt.date(2022, 7, 26)
    first = analytics.weekly_demand_forecast(spark, folder).collect()
    second = analytics.weekly_demand_forecast(spark, folder).collect()
    key = lambda r: (r["sku"], r["site_id"])
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    actual = {}
    last_week = {}
    target_rows = 0
    for r in spark.read.parquet(f"{folder}/forecasts.parquet").dropDuplicates(
            ["sku", "site_id", "week_start"]).collect():
        if r["week_start"] == week:
            target_rows += 1
            actual[key(r)] = r["sold_this_week"]
            last_week[key(r)] = r["sold_last_week"] or 0
    assert len(first) == target_rows
    assert all(r["predicted_units"] >= 0 and r["week_start"] == week for r in first)
    scored = [(r["predicted_units"], actual[key(r)], last_week[key(r)]) for r in first
              if actual[key(r)] is not None]
    model_mae = sum(abs(p - a) for p, a, _ in scored) / len(scored)
    naive_mae = sum(abs(b - a) for _, a, b in scored) / len(scored)
    assert model_mae <= 0.9 * naive_mae


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_lift_matches_day_by_day_count(spark, scale):
    folder = scale_dir(scale)
    today = RunClock.of(None).today
    lines = spark.read.parquet(f"{folder}/order_lines.parquet").collect()
    first, last = min(r["order_day"] for r in lines), today - dt.timedelta(days=1)
    newest = {}
    for r in lines:
        if r["line_id"] not in newest or r["updated_at"] > newest[r["line_id"]]["updated_at"]:
            newest[r["line_id"]] = r
    units = defaultdict(int)
    for r in newest.values():
        if r["payment_mode"] == "F" and first <= r["order_day"] <= last:
            units[(r["sku"], r["org_id"], r["order_day"])] += r["quantity"]
    pair_of = {r["price_id"]: (r["sku"], r["org_id"])
               for r in spark.read.parquet(f"{folder}/prices.parquet").collect()}
    promoted = defaultdict(set)
    for p in spark.read.parquet(f"{folder}/promotions.parquet").collect():
        if p["status"] == "cancelled" or p["price_id"] not in pair_of:
            continue
        start = dt.datetime.fromtimestamp(p["start_epoch"], dt.timezone.utc).date()
        end = last if p["end_epoch"] is None else \
            dt.datetime.fromtimestamp(p["end_epoch"] - 1, dt.timezone.utc).date()
        day = max(start, first)
        while day <= min(end, last):
            promoted[pair_of[p["price_id"]]].add(day)
            day += dt.timedelta(days=1)
    calendar = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    exp = {}
    for (sku, org), days in promoted.items():
        if not days:
            continue
        base_units, compared, sold, base = 0, 0, 0, 0.0
        for weekday in {d.weekday() for d in days}:
            on = [d for d in days if d.weekday() == weekday]
            off = [d for d in calendar if d.weekday() == weekday and d not in days]
            base_units += sum(units.get((sku, org, d), 0) for d in off)
            if off:
                compared += len(on)
                sold += sum(units.get((sku, org, d), 0) for d in on)
                base += len(on) * sum(units.get((sku, org, d), 0) for d in off) / len(off)
        exp[(sku, org)] = (len(days), sum(units.get((sku, org, d), 0) for d in days), base_units,
                           sold / base - 1.0 if compared and base else None)
    got = {(r["sku"], r["org_id"]): (r["promo_days"], r["promo_units"], r["base_units"],
                                     r["lift"])
           for r in analytics.markdown_sales_lift(spark, folder).collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in exp.items()}
    assert all(close(got[k][3], v[3], 1e-9) for k, v in exp.items())
