"""Promotion publishing: slots on every weekday, the flash feed, regional
routing, and the regional CSV feeds read back from a committed run."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import tempfile

import pytest

from lotwise.config import RunClock
from lotwise.operators import promotions
from lotwise.plans import clearance
from lotwise.sources.publish import committed_run, read_published
from tests.conftest import scale_dir

MON, TUE, WED, THU, FRI, SAT, SUN = range(7)

# The expected slot table, written out per org as the schedule promises it:
# (slot, start clock, end day offset, end clock, flash flag, share, extra units).
def expected_slots(org: int, weekday: int):
    out = []
    if org in (1, 2, 4):
        out.append(("base", "12:00:00", 0, "12:59:00", "Y", 0.3, 1))
    elif org in (10, 25):
        out.append(("base", "20:00:00", 0, "23:59:00", "Y", 0.3, 1))
    else:
        days = {15: (MON, WED, THU, SAT, SUN), 17: (MON, WED, SUN), 23: (MON, WED, THU)}.get(org, range(7))
        if weekday in days:
            out.append(("base", "19:00:00", 0, "23:59:00", "Y", 0.3, 1))
    evening = {1: "19:00:00", 2: "20:00:00", 4: "20:00:00", 25: "20:00:00"}
    if org in evening:
        out.append(("evening", evening[org], 0, "23:59:00", "Y", 0.4, 0))
    afternoon = {1: ("13:00:00", "18:59:00"), 2: ("13:00:00", "19:59:00"), 4: ("13:00:00", "19:59:00"),
                 25: ("12:00:00", "19:59:00")}
    if org in afternoon:
        out.append(("afternoon", afternoon[org][0], 0, afternoon[org][1], "N", 0.2, 1))
    if org in (1, 2, 4, 25):
        out.append(("overnight", "23:59:59", 1, "10:59:59", "N", 0.1, 1))
    elif org in (10, 15):
        out.append(("overnight", "23:59:59", 1, "10:59:00", "N", 0.3, 1))
    elif org in (7, 17, 23):
        out.append(("overnight", "23:59:59", 1, "13:29:00", "N", 0.3, 1))
    if org == 10:
        out.append(("late", "14:30:00", 0, "19:59:00", "N", 0.3, 1))
    elif org in (7, 15, 17, 23):
        out.append(("late", "14:30:00", 0, "18:59:00", "N", 0.3, 1))
    return out


ORGS = [1, 2, 4, 7, 10, 15, 17, 23, 25, 99]
QUANTITIES = [1, 5, 25, 37]   # 0.3 * 5 = 1.5 and 0.1 * 25 = 2.5 are ties


def review_frame(spark):
    rows = [(org, 1000 + i, 30.0, 1.5, "N", "R", q) for org in ORGS for i, q in enumerate(QUANTITIES)]
    rows.append(rows[0])   # a repeated recommendation stays repeated
    return spark.createDataFrame(
        rows, "org_id int, sku long, discount double, floor_price double, price_priority string, "
              "storage_type string, qty_to_clear long")


@pytest.mark.parametrize("day", [dt.date(2022, 7, 25) + dt.timedelta(days=i) for i in range(7)])
def test_schedule_slots_on_every_weekday(spark, day):
    clock = RunClock.of(dt.datetime(day.year, day.month, day.day, 15, 0, 0))
    review = review_frame(spark)
    got = sorted(
        (r["sales_org_id"], r["product_id"], r["slot"], r["start_time"], r["end_time"], r["is_lighting_deal"],
         r["limit_quantity"], r["special_price"], r["max_order_quantity"], r["reason"])
        for r in promotions.promotion_schedule(review, clock).collect())
    exp = []
    for org, sku, _, floor, _, _, q in review.collect():
        for slot, start, offset, end, flash, share, extra in expected_slots(org, day.weekday()):
            end_day = day + dt.timedelta(days=offset)
            exp.append((org, sku, slot, f"{day.isoformat()} {start}", f"{end_day.isoformat()} {end}", flash,
                        int(round(share * q)) + extra, floor, 5, "Clearance"))
    assert got == sorted(exp)


def test_flash_feed_has_one_row_per_recommendation(spark):
    clock = RunClock.of(None)
    review = review_frame(spark)
    got = sorted(tuple(r) for r in promotions.flash_deal_feed(review, clock).collect())
    exp = sorted((org, sku, clock.run_date, 10, int(round(0.3 * q)) + 1, 99)
                 for org, sku, _, _, _, _, q in review.collect())
    assert got == exp


def test_routing_mirrors_new_york_and_drops_unrouted_orgs(spark):
    review = review_frame(spark)
    sched = promotions.promotion_schedule(review, RunClock.of(None)).drop("slot")
    routed = promotions.route_regions(sched, promotions.routes_frame(spark))
    rows = routed.collect()
    regions = {r["region"] for r in rows}
    assert regions == {"BA", "LA", "WA", "TX", "NY", "IL", "FL", "MA"}
    assert not {r["sales_org_id"] for r in rows} & {17, 25, 99}

    def body(region):
        return sorted(tuple(v for k, v in r.asDict().items() if k not in ("region", "sales_org_id"))
                      for r in rows if r["region"] == region)
    assert body("MA") == body("NY") and body("NY")
    assert {r["sales_org_id"] for r in rows if r["region"] == "MA"} == {12}


def test_regional_feeds_read_back_from_the_committed_run(spark):
    folder = scale_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="lotwise-feeds-")
    first = clearance.clearance_run(spark, folder, root=root)
    first_run = committed_run(spark, root, "clearance", None)
    routed = clearance.clearance_run(spark, folder, root=root)
    second_run = committed_run(spark, root, "clearance", None)
    assert first_run and second_run and second_run > first_run

    feed = read_published(spark, root, "clearance", "special_price_feed", None, fmt="csv")
    cols = [c for c in routed.columns]
    def as_text(df):
        return sorted(tuple("" if r[c] is None else str(r[c]) for c in cols) for r in df.select(*cols).collect())
    assert as_text(feed) == as_text(routed) == as_text(first)
    region_dirs = {d for d in os.listdir(
        f"{root}/clearance/special_price_feed/as_of={RunClock.of(None).stamp}/run={second_run}")
        if d.startswith("region=")}
    assert region_dirs == {f"region={r}" for r in {row["region"] for row in routed.collect()}}

    flash = read_published(spark, root, "clearance", "flash_feed", None, fmt="csv")
    review = read_published(spark, root, "clearance", "review_table", None)
    routes = {1: [1], 2: [2], 4: [4], 10: [10], 7: [7, 12], 15: [15], 23: [23]}
    expected_flash = sum(len(routes.get(r["org_id"], [])) for r in review.collect())
    assert flash.count() == expected_flash


def test_empty_feeds_read_back_as_empty_tables(spark, out_dir):
    run = clearance.ClearanceRun(spark, scale_dir("sf0.001"), "2019-01-01 15:00:00")
    assert run.publish(out_dir).count() == 0
    for name in ("special_price_feed", "flash_feed"):
        feed = clearance.read_regional_feed(spark, out_dir, name, run.clock)
        assert feed.count() == 0 and "region" in feed.columns
    assert clearance.read_regional_feed(spark, out_dir, "flash_feed", "2020-01-01") is None


def test_feed_conflicts_equal_a_comparison_of_all_offers(spark):
    rng = random.Random(2)
    times = ["2022-07-28 00:00:00", "2022-07-28 06:00:00", "2022-07-28 12:00:00", "2022-07-29 00:00:00"]
    rows = [[(rng.choice([1, 2, None]), rng.randint(1, 4), rng.choice([5.0, 10.0]), rng.choice([1.0, 2.0, None]), *sorted(rng.sample(times, 2)))
             for _ in range(n)] for n in (60, 20)]
    schema = "sales_org_id int, product_id long, discount_percentage double, special_price double, start_time string, end_time string"
    found = promotions.feed_conflicts(*[spark.createDataFrame(r, schema) for r in rows]).collect()
    offers = [(feed, *r) for feed, part in enumerate(rows) for r in set(part)]
    expected = {}
    for a, b in itertools.combinations(offers, 2):
        if a[1] is not None and a[1:3] == b[1:3] and a[3:5] != b[3:5] and a[5] < b[6] and b[5] < a[6]:
            counts = expected.setdefault(a[1:3], [0, 0, 0, 99.0, 0.0])
            counts[2 if a[0] != b[0] else a[0]] += 1
            counts[3:] = min(counts[3], a[3], b[3]), max(counts[4], a[3], b[3])
    assert {tuple(r)[:2]: list(r)[2:] for r in found} == expected
