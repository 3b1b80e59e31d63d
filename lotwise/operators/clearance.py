"""Clearance decision: candidates, first markdown, sell-through ladder,
final discount, promo pricing, floors and the review rows.

Every step after ``clearance_candidates`` is a per-row column expression,
so the whole decision is one projection over the candidates: no join, no
shuffle and no Python.  The step functions add columns and keep the frame
whole; the query functions select what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import ClearancePolicy, RunClock
from lotwise.functions import (
    as_int, cap, gross_margin_pct, higher_or_first, margin_decay_discount, round2,
    safe_divide, snap_down, snap_nearest,
)

CANDIDATE_COLUMNS = [
    "warehouse_id", "site_id", "org_id", "sku", "expire_epoch", "display_name", "quantity",
    "booking", "qty_to_clear", "sellable", "days_to_ship", "shelf_life", "reminder_limit",
    "outbound_limit", "category_code", "price_code", "storage_type", "base_price", "list_cost",
    "cost", "gm", "daily_sold_qty", "units_2d", "days_2d", "units_4d", "days_4d", "discount_pct",
]


def clearance_candidates(pool: DataFrame, sites: DataFrame, price_demand: DataFrame,
                         stock: DataFrame, velocity: DataFrame, recent: DataFrame,
                         bookings: DataFrame) -> DataFrame:
    """Pooled lots with site, org, price, stock, sales, recent discount and
    bookings, keeping lots with units left to clear.

    ``sites`` is ``active_sites`` (a lot in a warehouse without an active
    site drops).  A lot pairs with every price-demand row of its (sku, org),
    and of its site if these rows have one.
    """
    lots = pool.join(sites.select("warehouse_id", "site_id", "org_id"), "warehouse_id")
    place = ["org_id", "site_id"] if "site_id" in price_demand.columns else ["org_id"]
    rows = (lots.join(price_demand, ["sku", *place], "left")
            .join(stock, ["sku", "site_id"], "left")
            .join(velocity, ["sku", "org_id"], "left")
            .join(recent, ["sku", "org_id"], "left")
            .join(bookings, ["sku", "org_id"], "left"))
    rows = rows.withColumns({
        "booking": F.coalesce("booking", F.lit(0)).cast("long"),
        "units_2d": F.coalesce("units_2d", F.lit(0)).cast("long"),
        "units_4d": F.coalesce("units_4d", F.lit(0)).cast("long"),
    })
    rows = rows.withColumns({
        "qty_to_clear": F.col("quantity") - F.col("booking"),
        "cost": higher_or_first("list_cost", "avg_cost"),
    })
    rows = rows.filter((F.col("sellable") > 0) & (F.col("base_price") > 0) & (F.col("qty_to_clear") > 0))
    rows = rows.withColumn("gm", gross_margin_pct("cost", "base_price"))
    return rows.select(*CANDIDATE_COLUMNS)


def with_initial_markdown(df: DataFrame) -> DataFrame:
    """``initial_discount`` for candidates without a recent promotion: the
    margin-decay discount for the share of the reminder window left,
    snapped down to a multiple of 5."""
    ratio = safe_divide("days_to_ship", F.col("reminder_limit") - F.col("outbound_limit"))
    decay = margin_decay_discount("gm", ratio)
    return df.withColumn("initial_discount",
                         F.when(F.col("discount_pct").isNull(), snap_down(decay, 5.0)))


def _chilled(policy: ClearancePolicy):
    lo, hi = policy.chilled_range
    return as_int("category_code").between(lo, hi)


def with_sell_through(df: DataFrame, policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Share of a promoted lot expected to sell by ship-by at its recent speed.

    Long-dated lots (21+ days chilled, 30+ days otherwise) use the four-day
    window, the rest the two-day window.  ``reported_sell_through`` keeps the
    value only on the two-day path (0 otherwise).
    """
    chilled = _chilled(policy)
    long_window = F.when(chilled, F.col("days_to_ship") >= policy.long_window_days_chilled) \
        .otherwise(F.col("days_to_ship") >= policy.long_window_days_other)
    long_window = F.coalesce(long_window, F.lit(False))
    v = F.when(long_window, safe_divide("units_4d", "days_4d")).otherwise(safe_divide("units_2d", "days_2d"))
    k = F.when(chilled, F.lit(policy.chilled_sell_through_offset)).otherwise(F.lit(0.0))
    st = safe_divide(v * F.col("days_to_ship") - k, "qty_to_clear")
    promoted = F.col("discount_pct").isNotNull()
    return df.withColumns({
        "window": F.when(promoted, F.when(long_window, F.lit("4d")).otherwise(F.lit("2d"))),
        "sell_through": F.when(promoted, st),
        "reported_sell_through": F.when(promoted, F.when(long_window, F.lit(0.0)).otherwise(st)),
    })


def with_markdown_ladder(df: DataFrame, policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Raise the recent discount by 0-4 steps according to sell-through.

    Without a sell-through the raw discount is 0, or all steps are added with
    the policy's ``stalled_as_zero``.  ``ease_fast_sellers`` lowers the
    discount of lots that sell far too fast.
    """
    short, near, other = policy.steps
    step = F.when(F.col("shelf_life") <= policy.short_life_days, F.lit(short)) \
        .when(F.col("days_to_ship") <= policy.near_ship_days, F.lit(near)).otherwise(F.lit(other))
    d, st = F.col("discount_pct"), F.col("sell_through")
    if policy.stalled_as_zero:
        st = F.coalesce(st, F.lit(0.0))
    raw = F.when(st.isNull(), F.lit(0.0))
    if policy.ease_fast_sellers:
        raw = raw.when(st >= policy.fast_sell_through, snap_nearest(d * 0.9, policy.snap))
    for threshold, steps in policy.ladder:
        raw = raw.when(st >= threshold, d + F.lit(float(steps)) * F.col("step"))
    raw = raw.otherwise(d + F.lit(float(policy.max_steps)) * F.col("step"))
    promoted = d.isNotNull()
    return df.withColumn("step", F.when(promoted, step)).withColumn("raw_discount", F.when(promoted, raw))


def with_clearance_discount(df: DataFrame, policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Final discount: drop non-positive raw discounts, cap, then round to a
    multiple of 5 (ties to even), in that order."""
    raw = F.when(F.col("discount_pct").isNull(), F.col("initial_discount")).otherwise(F.col("raw_discount"))
    out = df.withColumn("_raw", raw).filter(F.col("_raw") > 0)
    return out.withColumn("discount", snap_nearest(cap("_raw", policy.cap), policy.snap)).drop("_raw")


def with_promo_pricing(df: DataFrame, clock: RunClock) -> DataFrame:
    """Promo price, the price one cent lower and its margin, and the run date."""
    promo = round2(F.col("base_price") * (F.lit(100.0) - F.col("discount")) / F.lit(100.0))
    out = df.withColumn("promo_price", promo)
    out = out.withColumn("penny_price", F.col("promo_price") - F.lit(0.01))
    return out.withColumns({
        "new_margin": gross_margin_pct("cost", "penny_price"),
        "run_date": F.lit(clock.run_date),
    })


def with_price_floors(df: DataFrame, floors: DataFrame) -> DataFrame:
    """Attach each SKU's floor (0 without one) and flag promo prices below it
    for a manual change.  The promo price itself is not clamped."""
    out = df.join(floors, "sku", "left").withColumn("floor_price", F.coalesce("floor_price", F.lit(0.0)))
    algo = (F.col("promo_price") - F.col("floor_price")) >= 0
    return out.withColumns({
        "class": F.when(algo, F.lit("algo")).otherwise(F.lit("change")),
        "price_priority": F.when(algo, F.lit("N")).otherwise(F.lit("Y")),
    })


def without_exempt_and_restricted(df: DataFrame, exemptions: DataFrame, restrictions: DataFrame,
                                  category_col, department_col=None) -> DataFrame:
    """Drop rows of exempt SKUs and rows whose (category id, price code) is
    a restricted pair.  With ``department_col``, the department's number, a
    restriction of a category below 100 holds for that whole department.

    Both lists are plain joins: the planner broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    out = df.join(exemptions.select("sku").distinct(), "sku", "left_anti")
    rules = restrictions.select(F.col("category_id").alias("_rc"), F.col("price_code").alias("_rp")).distinct()
    out = out.withColumn("_cat", category_col)
    out = out.join(rules, (F.col("_cat") == F.col("_rc")) & (F.col("price_code") == F.col("_rp")),
                   "left_anti")
    if department_col is not None:
        out = out.withColumn("_dept", department_col)
        out = out.join(rules.filter("_rc < 100"), (F.col("_dept") == F.col("_rc")) & (F.col("price_code") == F.col("_rp")),
                       "left_anti").drop("_dept")
    return out.drop("_cat")


def clearance_decisions(candidates: DataFrame, clock: RunClock,
                        policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Candidates with every decision column up to the final discount and
    promo pricing (rows without a positive raw discount dropped)."""
    out = with_initial_markdown(candidates)
    out = with_sell_through(out, policy)
    out = with_markdown_ladder(out, policy)
    out = with_clearance_discount(out, policy)
    return with_promo_pricing(out, clock)


REVIEW_COLUMNS = [
    "warehouse_id", "site_id", "org_id", "sku", "expire_epoch", "display_name", "storage_type",
    "category_code", "price_code", "quantity", "booking", "qty_to_clear", "sellable", "days_to_ship",
    "shelf_life", "base_price", "cost", "gm", "units_2d", "days_2d", "units_4d", "days_4d",
    "reported_sell_through", "discount", "promo_price", "penny_price", "new_margin", "run_date",
    "floor_price", "class", "price_priority",
]


def review_from_priced(priced: DataFrame, exemptions: DataFrame, restrictions: DataFrame,
                       policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Review rows from decisions that already carry their floor check:
    exempt SKUs and restricted pairs removed, repeated rows kept."""
    department = F.substring("category_code", 1, 2).try_cast("int") if policy.match_department else None
    out = without_exempt_and_restricted(priced, exemptions, restrictions, as_int("category_code"), department)
    out = out.withColumn("reported_sell_through", F.coalesce("reported_sell_through", F.lit(0.0)))
    return out.select(*REVIEW_COLUMNS)


def clearance_review(decisions: DataFrame, floors: DataFrame, exemptions: DataFrame,
                     restrictions: DataFrame, policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Review rows: priced decisions with their floor check, minus exempt
    SKUs and restricted pairs.  Repeated rows stay."""
    return review_from_priced(with_price_floors(decisions, floors), exemptions, restrictions, policy)


def clearance_summary(candidates: DataFrame, review: DataFrame) -> DataFrame:
    """Per org: candidates, published recommendations, mean discount, units
    to clear and rows flagged for a manual price change."""
    cand = candidates.groupBy("org_id").agg(F.count(F.lit(1)).alias("candidates"))
    rec = review.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("recommended"), F.avg("discount").alias("mean_discount"),
        F.sum("qty_to_clear").alias("units_to_clear"),
        F.count(F.when(F.col("class") == "change", F.lit(1))).alias("changes"))
    out = cand.join(rec, "org_id", "left")
    return out.select("org_id", "candidates",
                      F.coalesce("recommended", F.lit(0)).cast("long").alias("recommended"),
                      "mean_discount",
                      F.coalesce("units_to_clear", F.lit(0)).cast("long").alias("units_to_clear"),
                      F.coalesce("changes", F.lit(0)).cast("long").alias("changes"))
