"""Allocation of bookings and markdown budgets against sequential and exact versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from lotwise.config import RunClock
from lotwise.operators import inventory
from lotwise.operators.lots import allocate_bookings, open_lots, plan_markdowns
from lotwise.plans.planning import booking_lot_allocation, markdown_budget_plan
from lotwise.sources.tables import SourceTables
from tests.conftest import scale_dir


def served_in_turn(bookings, lots):
    """Each day takes what is left, earliest expiry first."""
    left, out = {}, set()
    for org, warehouse, sku, expiry, ship_day, units in lots:
        left.setdefault((org, sku), []).append([expiry, warehouse, ship_day, units])
    for org, sku, day, units in sorted(bookings, key=lambda b: (str(b[0]), b[1], b[2])):
        for lot in sorted(left.get((org, sku), []) if org is not None else []):
            taken = min(units, lot[3]) if lot[2] >= day else 0
            if taken > 0:
                lot[3] -= taken
                units -= taken
                out.add((org, sku, day, lot[1], lot[0], taken))
        if units > 0:
            out.add((org, sku, day, None, None, units))
    return out


def test_bookings_take_lots_in_turn(spark):
    rng = random.Random(1)
    day = dt.date(2022, 7, 27)
    bookings = [(org, sku, day + dt.timedelta(d), rng.randint(0, 30)) for org in (None, 1, 2) for sku in range(60) for d in range(6) if rng.random() < 0.6]
    lots = [(org, 10 * org + w, sku, 1000 * e, day + dt.timedelta(e - 2), rng.choice([0, 3, 25, 60]))
            for org in (1, 2) for sku in range(60) for w in range(2) for e in range(9) if rng.random() < 0.3]
    found = allocate_bookings(
        spark.createDataFrame(bookings, "org_id int, sku long, delivery_day date, units long"),
        spark.createDataFrame(lots, "org_id int, warehouse_id int, sku long, expire_epoch long, ship_day date, lot_units long"))
    rows = [tuple(r) for r in found.select("org_id", "sku", "delivery_day", "warehouse_id", "expire_epoch", "units").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == served_in_turn(bookings, lots)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_booking_lot_allocation_over_the_tables(spark, scale):
    t, clock = SourceTables(spark, scale_dir(scale)), RunClock.of()
    newest, sums = {}, defaultdict(int)
    for r in t.order_lines.select("line_id", "updated_at", "org_id", "sku", "delivery_day", "quantity", "payment_mode").collect():
        if r[0] not in newest or newest[r[0]][1] < r[1]:
            newest[r[0]] = r
    for r in newest.values():
        if r["payment_mode"] == "F" and r["delivery_day"] and r["delivery_day"] >= clock.day(-1):
            sums[r["org_id"], r["sku"], r["delivery_day"]] += r["quantity"]
    lots = open_lots(t.lot_placements, t.products, inventory.active_sites(t.sites), inventory.location_stock_levels(t.inventory_moves), clock)
    lots = [tuple(r) for r in lots.select("org_id", "warehouse_id", "sku", "expire_epoch", "ship_day", "lot_units").collect()]
    rows = [tuple(r) for r in booking_lot_allocation(spark, scale_dir(scale)).select(
        "org_id", "sku", "delivery_day", "warehouse_id", "expire_epoch", "units").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == served_in_turn([(*k, n) for k, n in sums.items()], lots)


def units_sold(lot, x, lift=0.02):
    return min(lot["qty_to_clear"], lot["run_rate"] * max(lot["days_to_ship"], 0) * (1 + lift * x))


def paid(lot, x):
    return lot["base_price"] * units_sold(lot, x) * x / 100


def test_plans_come_near_the_best_one(spark):
    rng = random.Random(2)
    schema = "warehouse_id int, sku long, expire_epoch long, qty_to_clear long, days_to_ship int, base_price double, run_rate double"
    for case in range(3):
        lots = [(1, i, 5, rng.randint(1, 60), rng.randint(0, 9), rng.choice([0.0, 2.5, 4.99, 30.0]), rng.choice([0.0, 0.3, 2.0, 9.0])) for i in range(5)]
        frame = spark.createDataFrame(lots, schema)
        rows = [r.asDict() for r in frame.collect()]
        budget = sum(paid(r, 75) for r in rows) / 4
        steps = range(0, 80, 15)
        best = max(sum(units_sold(r, x) - units_sold(r, 0) for r, x in zip(rows, xs)) for xs in itertools.product(steps, repeat=5)
                   if sum(paid(r, x) for r, x in zip(rows, xs)) <= budget)
        plan = plan_markdowns(frame, step=15).collect()
        assert sum(r["markdown_cost"] for r in plan) <= budget * (1 + 1e-9)
        gain = sum(r["expected_units"] - units_sold(r.asDict(), 0) for r in plan)
        most = max(units_sold(r, 75) - units_sold(r, 0) for r in rows)
        assert gain >= best - max(0.01 * best, most) - 1e-9, case


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_markdown_budget_plan_spends_its_budget(spark, scale):
    plan = [r.asDict() for r in markdown_budget_plan(spark, scale_dir(scale)).collect()]
    assert len({(r["warehouse_id"], r["sku"], r["expire_epoch"]) for r in plan}) == len(plan) > 0
    budget, spent = sum(paid(r, 75) for r in plan) / 4, sum(r["markdown_cost"] for r in plan)
    assert spent <= budget * (1 + 1e-9)
    # No step that was left out would have fitted in and gained more per cost than one taken.
    def worth(r, x):
        return (units_sold(r, x) - units_sold(r, x - 5)) / max(paid(r, x) - paid(r, x - 5), 1e-12)
    taken = [worth(r, r["discount"]) for r in plan if r["discount"] > 0]
    left = [worth(r, r["discount"] + 5) for r in plan if r["discount"] < 75]
    assert not taken or min(taken) >= max(left) * 0.99
    for r in plan:
        assert r["expected_units"] == pytest.approx(units_sold(r, r["discount"]))
        assert r["markdown_cost"] == pytest.approx(paid(r, r["discount"]))


def test_no_lots_give_an_empty_plan(spark):
    empty = spark.createDataFrame([], "warehouse_id int, sku long, expire_epoch long, qty_to_clear long, days_to_ship int, base_price double, run_rate double")
    assert plan_markdowns(empty).collect() == []
