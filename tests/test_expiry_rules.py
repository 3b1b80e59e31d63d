"""The expiry-control steps, checked against row-at-a-time Python versions.

Lot positions come from Spark; the running exposure, days of inventory,
alerts, markdowns and the first-expired-first-out waste are recomputed
here with plain loops and compared as multisets of rows.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from lotwise.config import ExpiryPolicy
from lotwise.plans import analytics, expiry
from tests.conftest import scale_dir
from tests.frames import assert_same_rows

POLICY = ExpiryPolicy()
POS_KEY = ["sku", "warehouse_id", "expire_epoch", "org_id", "catalog_site_id", "price_id", "booking_day"]


def half_even(x: float) -> float:
    return float(round(x))


def round2(x: float) -> float:
    return half_even(x * 100.0) / 100.0


def div(a, b):
    if a is None or b is None or b == 0:
        return None
    return float(a) / float(b)


def norm(x):
    return round(x, 6) if isinstance(x, float) else x


def sort_rows(rows):
    return sorted(rows, key=lambda r: tuple((0, "") if v is None else (1, str(v)) for v in r))


def spark_rows(df, cols):
    return sort_rows([tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()])


def nulls_first(value):
    return (0, 0) if value is None else (1, value)


def running_totals(positions):
    """Running quantity - booking per (warehouse, org, sku) in position order;
    a null org makes every row its own group."""
    groups = defaultdict(list)
    for i, p in enumerate(positions):
        key = ("row", i) if p["org_id"] is None else (p["warehouse_id"], p["org_id"], p["sku"])
        groups[key].append(p)
    out = []
    for rows in groups.values():
        rows.sort(key=lambda p: tuple(nulls_first(p[c]) for c in
                                      ("expire_epoch", "catalog_site_id", "price_id", "booking_day")))
        total = 0
        for p in rows:
            total += p["quantity"] - p["booking"]
            out.append((p, total))
    return out


def alert_of(p, total):
    rate = p["run_rate"]
    stock = p["available_qty"] if p["org_id"] == POLICY.available_org else p["quantity"]
    doi = div(stock, rate)
    if rate is None or rate == 0:
        return doi, "N/A", total
    if doi is not None and doi > p["days_left"]:
        return doi, "Y", math.ceil((doi - p["days_left"]) * rate)
    return doi, "N", 0


def markdown_of(p, doi, alert):
    cost = p["list_cost"]
    if p["avg_cost"] is not None and cost is not None and p["avg_cost"] > cost:
        cost = p["avg_cost"]
    ratio = div(cost, p["base_price"])
    gm = None if ratio is None else round2(1.0 - ratio) * 100.0
    if alert == "Y" and p["shelf_life"] is not None and p["days_left"] < p["shelf_life"]:
        r = div(p["days_left"], None if p["outbound_limit"] is None else p["shelf_life"] - p["outbound_limit"])
        decay = None if gm is None or r is None else div(gm - gm * r, 100.0 - gm * r)
        excess = None if doi is None else div(doi - p["days_left"], doi)
        discount = None if decay is None or excess is None else 5.0 * half_even(decay * 100.0 * excess / 5.0)
    elif alert == "Y":
        discount = 0.0
    elif alert == "N/A":
        discount = 15.0 if gm is not None and gm >= 38 else 10.0 if gm is not None and gm >= 32 else 5.0
    else:
        discount = 0.0
    if discount is None or discount <= 0:
        return None
    base = p["base_price"]
    return cost, gm, discount, None if base is None else round2(base * (100.0 - discount) / 100.0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def positions(request, spark):
    folder = scale_dir(request.param)
    return folder, [r.asDict() for r in expiry.lot_positions(spark, folder).collect()]


def test_running_exposure_matches_loop(spark, positions):
    folder, pos = positions
    cols = POS_KEY + ["quantity", "booking", "running_total"]
    exp = sort_rows([tuple(norm(p[c]) for c in cols[:-1]) + (t,) for p, t in running_totals(pos)])
    assert_same_rows(spark_rows(expiry.cumulative_exposure(spark, folder), cols), exp, "cumulative_exposure")


def test_alerts_match_loop(spark, positions):
    folder, pos = positions
    cols = POS_KEY + ["days_left", "running_total", "doi", "alert", "amount_to_clear"]
    exp = []
    for p, total in running_totals(pos):
        doi, alert, amount = alert_of(p, total)
        exp.append(tuple(norm(p[c]) for c in POS_KEY) + (p["days_left"], total, norm(doi), alert, amount))
    assert_same_rows(spark_rows(expiry.expiry_alerts(spark, folder), cols), sort_rows(exp), "expiry_alerts")


def test_markdowns_match_loop(spark, positions):
    folder, pos = positions
    cols = POS_KEY + ["alert", "amount_to_clear", "cost", "gm", "discount", "promo_price"]
    exp = []
    for p, total in running_totals(pos):
        doi, alert, amount = alert_of(p, total)
        md = markdown_of(p, doi, alert)
        if md is not None:
            exp.append(tuple(norm(p[c]) for c in POS_KEY) + (alert, amount) + tuple(norm(v) for v in md))
    assert_same_rows(spark_rows(expiry.expiry_markdown(spark, folder), cols), sort_rows(exp), "expiry_markdown")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fefo_waste_matches_sequential_loop(spark, scale):
    folder = scale_dir(scale)
    lots = [r.asDict() for r in expiry.shippable_lots(spark, folder).collect()]
    org_of = {r["warehouse_id"]: r["org_id"] for r in expiry.active_sites(spark, folder).collect()}
    rates = {(r["sku"], r["org_id"]): r["run_rate"] for r in analytics.sku_run_rate(spark, folder).collect()}
    groups = defaultdict(list)
    for lot in lots:
        groups[(lot["warehouse_id"], lot["sku"])].append(lot)
    exp = []
    for rows in groups.values():
        rows.sort(key=lambda r: r["expire_epoch"])
        sold_through = 0.0
        for lot in rows:
            org = org_of.get(lot["warehouse_id"])
            rate = rates.get((lot["sku"], org), 0.0) if org is not None else 0.0
            rate = 0.0 if rate is None else rate
            q = float(max(lot["quantity"], 0))
            now = min(sold_through + q, rate * lot["days_left"])
            sold = now - sold_through
            sold_through = now
            exp.append((lot["warehouse_id"], lot["sku"], lot["expire_epoch"], org, lot["quantity"],
                        lot["days_left"], norm(rate), norm(sold), norm(q - sold)))
    cols = ["warehouse_id", "sku", "expire_epoch", "org_id", "quantity", "days_left", "rate",
            "expected_sold", "expected_waste"]
    got = spark_rows(analytics.fefo_expected_waste(spark, folder), cols)
    assert_same_rows(got, sort_rows(exp), "fefo_expected_waste")
