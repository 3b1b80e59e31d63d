"""The clearance decision, checked against a row-at-a-time Python version.

The Spark job computes every decision step as column expressions.  Here the
same rules are written as a plain loop over candidate rows, run on the
candidates of real table sets and on hand-built boundary rows, and the two
results are compared as multisets.
"""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lotwise.config import ClearancePolicy, Policies, RunClock
from lotwise.operators import clearance as ops
from lotwise.plans import clearance
from tests.conftest import scale_dir
from tests.frames import assert_same_rows, close

POLICY = ClearancePolicy()


def half_even(x: float) -> float:
    return float(round(x))


def round2(x: float) -> float:
    return half_even(x * 100.0) / 100.0


def div(a, b):
    if a is None or b is None or b == 0:
        return None
    return float(a) / float(b)


def steps(c: dict) -> dict:
    """The decision values before the positive-discount filter."""
    gm, dts = c["gm"], c["days_to_ship"]
    out = {"initial_discount": None, "window": None, "sell_through": None, "reported": None,
           "step": None, "raw_discount": None}
    if c["discount_pct"] is None:
        ratio = div(dts, None if c["reminder_limit"] is None or c["outbound_limit"] is None
                    else c["reminder_limit"] - c["outbound_limit"])
        decay = None if gm is None or ratio is None else div(gm - gm * ratio, 100.0 - gm * ratio)
        out["initial_discount"] = None if decay is None else 5.0 * math.floor(decay * 100.0 / 5.0)
        out["raw"] = out["initial_discount"]
        return out
    code = c["category_code"]
    chilled = code is not None and str(code).strip().isdigit() and 1300 <= int(code) <= 1399
    long_window = dts is not None and dts >= (21 if chilled else 30)
    units, days = (c["units_4d"], c["days_4d"]) if long_window else (c["units_2d"], c["days_2d"])
    v = div(units, days)
    k = 2.0 if chilled else 0.0
    st = None if v is None or dts is None else div(v * dts - k, c["qty_to_clear"])
    out["window"] = "4d" if long_window else "2d"
    out["sell_through"] = st
    out["reported"] = 0.0 if long_window else st
    life = c["shelf_life"]
    if life is not None and life <= 21:
        step = 5.0
    elif dts is not None and dts <= 30:
        step = 2.5
    else:
        step = 1.25
    d = c["discount_pct"]
    if st is None:
        raw = 0.0
    elif st >= 0.95:
        raw = d
    elif st >= 0.85:
        raw = d + step
    elif st >= 0.75:
        raw = d + 2 * step
    elif st >= 0.65:
        raw = d + 3 * step
    else:
        raw = d + 4 * step
    out.update(step=step, raw_discount=raw, raw=raw)
    return out


def decide(c: dict, floors: dict, run_date: str):
    """One candidate row -> its decision row, or None when it is dropped."""
    out = steps(c)
    raw = out["raw"]
    if raw is None or raw <= 0:
        return None
    capped = 75.0 if raw > 75.0 else raw
    discount = 5.0 * half_even(capped / 5.0)
    promo = round2(c["base_price"] * (100.0 - discount) / 100.0)
    penny = promo - 0.01
    ratio = div(c["cost"], penny)
    margin = None if ratio is None else round2(1.0 - ratio) * 100.0
    floor = floors.get(c["sku"], 0.0)
    cls = "algo" if promo - floor >= 0 else "change"
    out.update(discount=discount, promo_price=promo, penny_price=penny, new_margin=margin,
               run_date=run_date, floor_price=floor, klass=cls, price_priority="Y" if cls == "change" else "N")
    return out


def floors_of(spark, folder):
    rules = spark.read.parquet(f"{folder}/price_rules.parquet").collect()
    best = {}
    for r in rules:
        if r["rule_type"] == "floor" and r["sku"] is not None:
            if r["sku"] not in best or r["rule_id"] > best[r["sku"]][0]:
                best[r["sku"]] = (r["rule_id"], r["floor_price"])
    return {sku: (0.0 if price is None else price) for sku, (_, price) in best.items()}


def expected(candidates, floors, run_date):
    rows = []
    for c in candidates:
        d = decide(c.asDict(), floors, run_date)
        if d is not None:
            rows.append((c, d))
    return rows


def norm(x):
    if isinstance(x, float):
        return round(x, 6)
    return x


def sort_rows(rows):
    return sorted(rows, key=lambda r: tuple((0, "") if v is None else (1, str(v)) for v in r))


def spark_rows(df, cols):
    return sort_rows([tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()])


KEY = ["warehouse_id", "org_id", "sku", "expire_epoch"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, spark):
    folder = scale_dir(request.param)
    cands = clearance.clearance_candidates(spark, folder).collect()
    return folder, cands, floors_of(spark, folder)


def test_discount_and_pricing_match_row_loop(spark, table_set):
    folder, cands, floors = table_set
    run_date = RunClock.of(None).run_date
    want = expected(cands, floors, run_date)
    cols = KEY + ["discount", "promo_price", "penny_price", "new_margin", "run_date"]
    got = spark_rows(clearance.promo_pricing(spark, folder), cols)
    exp = sort_rows([tuple(norm(c[k]) for k in KEY) + tuple(norm(d[k]) for k in cols[len(KEY):])
                     for c, d in want])
    assert_same_rows(got, exp, "promo_pricing")


def test_floors_match_row_loop(spark, table_set):
    folder, cands, floors = table_set
    want = expected(cands, floors, RunClock.of(None).run_date)
    cols = KEY + ["promo_price", "floor_price", "class", "price_priority"]
    got = spark_rows(clearance.price_floors(spark, folder), cols)
    exp = sort_rows([tuple(norm(c[k]) for k in KEY)
                     + (norm(d["promo_price"]), norm(d["floor_price"]), d["klass"], d["price_priority"])
                     for c, d in want])
    assert_same_rows(got, exp, "price_floors")


def test_ladder_and_sell_through_match_row_loop(spark, table_set):
    folder, cands, _ = table_set
    exp_st, exp_ladder = [], []
    for c in cands:
        if c["discount_pct"] is None:
            continue
        v = steps(c.asDict())
        key = tuple(norm(c[k]) for k in KEY)
        exp_st.append(key + (v["window"], norm(v["sell_through"]), norm(v["reported"])))
        exp_ladder.append(key + (norm(v["step"]), norm(v["raw_discount"])))
    got_st = spark_rows(clearance.sell_through(spark, folder),
                        KEY + ["window", "sell_through", "reported_sell_through"])
    assert_same_rows(got_st, sort_rows(exp_st), "sell_through")
    got_ladder = spark_rows(clearance.markdown_ladder(spark, folder), KEY + ["step", "raw_discount"])
    assert_same_rows(got_ladder, sort_rows(exp_ladder), "markdown_ladder")


def test_initial_markdown_matches_row_loop(spark, table_set):
    folder, cands, _ = table_set
    exp = []
    for c in cands:
        if c["discount_pct"] is not None:
            continue
        v = steps(c.asDict())
        exp.append(tuple(norm(c[k]) for k in KEY)
                   + (norm(c["gm"]), c["days_to_ship"], norm(v["initial_discount"])))
    got = spark_rows(clearance.initial_markdown(spark, folder),
                     KEY + ["gm", "days_to_ship", "initial_discount"])
    assert_same_rows(got, sort_rows(exp), "initial_markdown")


# -- hand-built boundary rows --------------------------------------------

def candidate(**values):
    base = {c: None for c in ops.CANDIDATE_COLUMNS}
    base.update(warehouse_id=1, site_id=1, org_id=1, sku=1, expire_epoch=0, quantity=10, booking=0,
                qty_to_clear=10, sellable=5, base_price=10.0, list_cost=5.0, cost=5.0, gm=50.0,
                units_2d=0, units_4d=0, days_to_ship=10, reminder_limit=20, outbound_limit=5,
                shelf_life=60, category_code="1350")
    base.update(values)
    return base


@pytest.fixture(scope="module")
def candidate_schema(spark):
    return clearance.clearance_candidates(spark, scale_dir("sf0.001")).schema


def decided(spark, schema, rows):
    df = spark.createDataFrame([Row(**{c: r[c] for c in ops.CANDIDATE_COLUMNS}) for r in rows], schema)
    return ops.clearance_decisions(df, RunClock.of(None), POLICY)


def test_rounding_ties_go_to_even_after_the_filter(spark, candidate_schema):
    # Recent discount d with sell-through >= 0.95 keeps d as the raw discount.
    rows = [candidate(sku=i, discount_pct=d, units_2d=100, days_2d=2, days_to_ship=10)
            for i, d in enumerate([22.5, 27.5, 2.5, 0.0, -5.0, 80.0, 77.5])]
    got = {r["sku"]: r["discount"] for r in decided(spark, candidate_schema, rows).collect()}
    assert got == {0: 20.0, 1: 30.0, 2: 0.0, 5: 75.0, 6: 75.0}


@pytest.mark.parametrize("sold,expected_steps", [
    (200, 0),    # sell-through far above 0.95 keeps the recent discount
    (18, 1),     # 0.9: below 0.95, at least 0.85
    (19, 0),     # exactly 0.95 keeps the recent discount
    (16, 2),     # 0.8
    (14, 3),     # 0.7
    (1, 4),      # below 0.65
])
def test_ladder_steps_follow_sell_through(spark, candidate_schema, sold, expected_steps):
    # Not chilled (k = 0), two-day window: v = sold / 2, st = v * 2 / 20 = sold / 20.
    row = candidate(discount_pct=10.0, units_2d=sold, days_2d=2, days_to_ship=2, qty_to_clear=20,
                    category_code="2100", shelf_life=60)
    out = decided(spark, candidate_schema, [row]).collect()[0]
    assert out["step"] == 2.5
    assert out["raw_discount"] == 10.0 + expected_steps * 2.5


def test_missing_sell_through_gives_zero_and_drops(spark, candidate_schema):
    row = candidate(discount_pct=10.0, units_2d=0, days_2d=None)
    assert decided(spark, candidate_schema, [row]).count() == 0


def test_initial_markdown_is_null_when_the_window_is_empty(spark, candidate_schema):
    rows = [candidate(sku=1, reminder_limit=5, outbound_limit=5),
            candidate(sku=2, gm=None),
            candidate(sku=3, gm=50.0, days_to_ship=0)]
    out = {r["sku"]: r for r in decided(spark, candidate_schema, rows).collect()}
    assert set(out) == {3}
    # r = 0: decay = gm / 100 * 100 = 50 -> 50
    assert out[3]["discount"] == 50.0


def test_floor_flag_compares_without_clamping(spark, candidate_schema):
    rows = [candidate(sku=7, discount_pct=40.0, units_2d=100, days_2d=2),
            candidate(sku=8, discount_pct=40.0, units_2d=100, days_2d=2)]
    floors = spark.createDataFrame([(7, 7.0), (8, 6.0)], "sku long, floor_price double")
    out = {r["sku"]: r for r in ops.with_price_floors(decided(spark, candidate_schema, rows), floors).collect()}
    assert close(out[7]["promo_price"], 6.0) and out[7]["class"] == "change" and out[7]["price_priority"] == "Y"
    assert out[8]["class"] == "algo" and out[8]["price_priority"] == "N"


# -- options ---------------------------------------------------------------

def test_options_for_stalled_and_fast_sellers(spark, candidate_schema):
    rows = [candidate(sku=1, discount_pct=10.0, units_2d=0, days_2d=None),
            candidate(sku=2, discount_pct=40.0, units_2d=200, days_2d=2, category_code="2100"),
            candidate(sku=3, discount_pct=40.0, units_2d=20, days_2d=2, category_code="2100", qty_to_clear=100)]
    df = spark.createDataFrame([Row(**{c: r[c] for c in ops.CANDIDATE_COLUMNS}) for r in rows], candidate_schema)

    def discounts(**options):
        out = ops.clearance_decisions(df, RunClock.of(None), replace(POLICY, **options))
        return {r["sku"]: r["discount"] for r in out.collect()}

    assert discounts() == {2: 40.0, 3: 40.0}
    assert discounts(stalled_as_zero=True) == {1: 20.0, 2: 40.0, 3: 40.0}
    assert discounts(ease_fast_sellers=True) == {2: 35.0, 3: 40.0}


def test_department_restrictions_and_exemptions(spark):
    rows = spark.createDataFrame([(1, "1350", "Std"), (2, "1350", "Club"), (3, "2101", "Std"), (4, "1350", None),
                                  (5, None, "Std"), (6, "2101", "Club")], "sku long, category_code string, price_code string")
    rules = spark.createDataFrame([(13, "Std"), (2101, "Club")], "category_id int, price_code string")
    exempt = spark.createDataFrame([(3,)], "sku long")
    category, department = F.col("category_code").cast("int"), F.substring("category_code", 1, 2).cast("int")

    def left(*columns):
        return sorted(r["sku"] for r in ops.without_exempt_and_restricted(rows, exempt, rules, *columns).collect())

    assert left(category) == [1, 2, 4, 5]
    assert left(category, department) == [2, 4, 5]


def test_lots_pair_with_the_demand_of_their_own_site(spark):
    folder = scale_dir("sf0.01")
    run = clearance.ClearanceRun(spark, folder, None, Policies(clearance=ClearancePolicy(match_site=True)))
    by_site = {(r["site_id"], r["sku"], r["org_id"]) for r in run.price_demand.collect()}
    got = [tuple(r) for r in run.candidates.select("site_id", "sku", "org_id").collect()]
    assert got and set(got) <= by_site


def test_policy_comparison_starts_from_the_review(spark):
    folder = scale_dir("sf0.01")
    rows = clearance.clearance_policy_comparison(spark, folder).collect()
    assert len({(r["setting"], r["org_id"]) for r in rows}) == len(rows)
    assert {r["setting"] for r in rows} == {"default", "match_site", "stalled_as_zero", "ease_fast_sellers",
                                            "match_department"}
    summary = {r["org_id"]: (r["recommended"], r["units_to_clear"])
               for r in clearance.clearance_summary(spark, folder).collect() if r["recommended"]}
    totals = {s: {r["org_id"]: (r["recommendations"], r["units_to_clear"]) for r in rows if r["setting"] == s}
              for s in ("default", "stalled_as_zero")}
    assert totals["default"] == summary
    assert all(totals["stalled_as_zero"][org][0] >= n for org, (n, _) in summary.items())
