"""Demand-side operators over current order lines and shelf availability.

Operators here take *current* order lines (one row per line id, its newest
version; see ``relational.current_lines``) and apply their own filters to
that version.  Sums and distinct-day counts are computed in two steps:
first per (sku, org, day), which combines map-side and shrinks a hot SKU to
one row per day, then per (sku, org).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.config import ALLOWED_CUISINES, RunClock
from lotwise.functions import date_lit, local_date_of_timestamp

PAID = "F"


def _paid_between(lines: DataFrame, first: dt.date | None, last: dt.date | None,
                  day_col: str = "order_day") -> DataFrame:
    cond = F.col("payment_mode") == PAID
    if first is not None:
        cond = cond & (F.col(day_col) >= date_lit(first))
    if last is not None:
        cond = cond & (F.col(day_col) <= date_lit(last))
    return lines.filter(cond)


def _chilled_paid(lines: DataFrame, department: str = "13", storage_type: str = "R") -> DataFrame:
    return lines.filter((F.col("payment_mode") == PAID) & (F.col("storage_type") == storage_type)
                        & (F.col("department") == department))


def units_by_day(lines: DataFrame, out: str = "units") -> DataFrame:
    """Sum of quantity per (sku, org, order day); NULL org is its own group."""
    return lines.groupBy("sku", "org_id", "order_day").agg(F.sum("quantity").alias(out))


def daily_sales(current: DataFrame, clock: RunClock, days: int = 3,
                department: str = "13", storage_type: str = "R") -> DataFrame:
    """Paid chilled units per (sku, org, day) over the ``days`` full days before T."""
    lines = _chilled_paid(current, department, storage_type).filter(
        F.col("order_day").between(date_lit(clock.day(-days)), date_lit(clock.day(-1))))
    return units_by_day(lines, "units")


def daily_bookings(current: DataFrame, clock: RunClock, department: str = "13",
                   storage_type: str = "R") -> DataFrame:
    """Paid chilled units booked per (sku, org, order day) from T-1 on."""
    lines = _chilled_paid(current, department, storage_type).filter(
        F.col("order_day") >= date_lit(clock.day(-1)))
    return units_by_day(lines, "booking")


def sales_velocity(current: DataFrame, pool_skus: DataFrame, clock: RunClock,
                   short_days: int = 2, long_days: int = 4) -> DataFrame:
    """Paid units and distinct selling days over the last two and four days.

    Only (sku, org) pairs that sold within the short window are kept.
    """
    long_first, last = clock.day(-long_days), clock.day(-1)
    short_first = clock.day(-short_days)
    lines = _paid_between(current, long_first, last).join(pool_skus, "sku", "left_semi")
    daily = units_by_day(lines, "units")
    short = F.col("order_day") >= date_lit(short_first)
    return (daily.groupBy("sku", "org_id")
            .agg(F.sum(F.when(short, F.col("units"))).alias("units_2d"),
                 F.count(F.when(short, F.lit(1))).alias("days_2d"),
                 F.sum("units").alias("units_4d"),
                 F.count(F.lit(1)).alias("days_4d"))
            .filter(F.col("days_2d") > 0))


def open_bookings(current: DataFrame, pool_skus: DataFrame, clock: RunClock) -> DataFrame:
    """Paid units due for delivery from T-1 on, per pooled (sku, org)."""
    lines = (current.filter((F.col("payment_mode") == PAID)
                            & (F.col("delivery_day") >= date_lit(clock.day(-1))))
             .join(pool_skus, "sku", "left_semi"))
    return lines.groupBy("sku", "org_id").agg(F.sum("quantity").alias("booking"))


def sku_run_rate(current: DataFrame, clock: RunClock, days: int = 28) -> DataFrame:
    """Trailing paid run rate per (sku, org); days without sales count as 0."""
    daily = units_by_day(_paid_between(current, clock.day(-days), clock.day(-1)), "units")
    return (daily.groupBy("sku", "org_id")
            .agg(F.sum("units").alias("units_28d"), F.count(F.lit(1)).alias("selling_days"))
            .withColumn("run_rate", F.col("units_28d") / F.lit(float(days))))


def availability_calendar(log: DataFrame, sites: DataFrame,
                          since: dt.date = dt.date(2022, 5, 15),
                          days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Map each availability snapshot to the sales day it governs: its
    org-local calendar date plus one day.

    ``days`` keeps the sales days from the first to the last given.  The log is
    then read two days wider on each side, which every time zone is within.
    """
    if days is not None:
        log = log.filter((F.col("recorded_at") >= date_lit(days[0] - dt.timedelta(days=3)).cast("timestamp"))
                         & (F.col("recorded_at") < date_lit(days[1] + dt.timedelta(days=2)).cast("timestamp")))
    orgs = (sites.filter(F.col("org_id").isNotNull())
            .select("org_id", F.col("org_time_zone").alias("time_zone")).distinct())
    rows = log.filter(F.to_date("recorded_at") > date_lit(since)).join(orgs, "org_id")
    out = rows.select("sku", "org_id", "recorded_at", "available", "time_zone",
                      F.date_add(local_date_of_timestamp("recorded_at", "time_zone"), 1).alias("day"))
    return out if days is None else out.filter(F.col("day").between(*map(date_lit, days)))


def sales_with_availability(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """``daily_sales`` with every snapshot that governs the day (none: one row)."""
    cal = calendar.select("sku", "org_id", F.col("day").alias("order_day"), "available", "recorded_at")
    return sales.join(cal, ["sku", "org_id", "order_day"], "left")


def in_stock_run_rate(rows: DataFrame, lot_orgs: DataFrame, stocked: DataFrame) -> DataFrame:
    """Mean daily units per (sku, org) over sales days not marked unavailable.

    ``rows`` is ``sales_with_availability``; rows marked unavailable go.
    ``lot_orgs`` and ``stocked`` are (sku, org_id) sets the pair must belong to.
    """
    rows = rows.filter(F.col("available").isNull() | (F.col("available") != 0))
    rows = rows.join(lot_orgs, ["sku", "org_id"], "left_semi").join(stocked, ["sku", "org_id"], "left_semi")
    return rows.groupBy("sku", "org_id").agg(F.avg(F.col("units").cast("double")).alias("run_rate"),
                                             F.count(F.lit(1)).alias("rows_used"))


def stockout_days(calendar: DataFrame, clock: RunClock, days: int = 14) -> DataFrame:
    """Days observed and days shown out of stock per (sku, org), T-13 to T."""
    cal = calendar.filter(F.col("day").between(date_lit(clock.day(-(days - 1))), date_lit(clock.today)))
    per_day = (cal.groupBy("sku", "org_id", "day")
               .agg(F.count("available").alias("_seen"),
                    F.count(F.when(F.col("available") != 0, F.lit(1))).alias("_in")))
    observed = F.col("_seen") > 0
    out = observed & (F.col("_in") == 0)
    return (per_day.groupBy("sku", "org_id")
            .agg(F.count(F.when(observed, F.lit(1))).alias("days_observed"),
                 F.count(F.when(out, F.lit(1))).alias("days_out"))
            .filter(F.col("days_observed") > 0)
            .withColumn("out_share", F.col("days_out") / F.col("days_observed")))


def top_selling_skus(current: DataFrame, clock: RunClock, top: int = 10, days: int = 7) -> DataFrame:
    """Top ``top`` SKUs by paid units per org over the last ``days`` days.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so an org's long tail never travels.
    """
    lines = _paid_between(current, clock.day(-days), clock.day(-1)).filter(F.col("org_id").isNotNull())
    units = lines.groupBy("org_id", "sku").agg(F.sum("quantity").alias("units"))
    w = Window.partitionBy("org_id").orderBy(F.col("units").desc(), F.col("sku").asc())
    return (units.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("org_id", F.col("rank").cast("int").alias("rank"), "sku", "units"))


def department_daily_sales(current: DataFrame) -> DataFrame:
    """Paid units, lines and distinct SKUs per (department, org, order day)."""
    lines = current.filter(F.col("payment_mode") == PAID)
    return (lines.groupBy("department", "org_id", "order_day")
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("sku").alias("skus")))


def order_reach_approx(current: DataFrame, clock: RunClock, days: int = 28,
                       size_log2: int = 14) -> DataFrame:
    """Approximate distinct paid orders per (sku, org) over the last ``days`` days.

    Sketches merge map-side, so a hot SKU costs one sketch per task rather than
    a shuffle of its order ids.  A sketch of few orders is only as large as
    those; with ``size_log2`` 14 it ends at 8 KB and an error of about 1 %.
    """
    lines = _paid_between(current, clock.day(-days), clock.day(-1))
    return lines.groupBy("sku", "org_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", size_log2)).alias("orders_est"))


def heavy_skus(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``min_share`` of all feed rows, with their share.

    Counts per SKU combine map-side; the total is a scalar subquery.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.withColumn("est_share", F.col("_n") / total)
            .filter(F.col("est_share") >= F.lit(min_share)).select("sku", "est_share"))


def weekly_price_demand(forecasts: DataFrame, products: DataFrame, sites: DataFrame,
                        prices: DataFrame, pool_skus: DataFrame, clock: RunClock,
                        cuisines=ALLOWED_CUISINES, excluded_departments=("01", "02"),
                        by_site: bool = False) -> DataFrame:
    """Base price, cost and two weeks of local sales per pooled SKU and org
    for the Tuesday week of T.

    Forecast rows reach prices through their site's org; a forecast without
    a price row keeps one row with the price columns NULL.  The daily rate
    is ``(this week + last week) / 14`` rounded half up (exact decimals).
    ``by_site`` keeps the rows of different sites apart, under their ``site_id``.
    """
    week = clock.week_start
    fc = (forecasts.filter((F.col("week_start") == date_lit(week))
                           & (F.upper(F.col("selling_local")) == "Y"))
          .join(pool_skus, "sku", "left_semi")
          .join(sites.select("site_id", F.col("org_id").alias("_site_org")), "site_id"))
    dept = F.substring("category_code", 1, 2)
    prod = (products.filter(F.col("cuisine").isin(*cuisines) & ~dept.isin(*excluded_departments))
            .select("sku", "storage_type", "cuisine", "category_code"))
    fc = fc.join(prod, "sku")
    pr = prices.select(F.col("sku").alias("_p_sku"), F.col("org_id"), "price", "base_price",
                       "list_cost", "price_code")
    rows = fc.join(pr, (fc["sku"] == pr["_p_sku"]) & (fc["_site_org"] == pr["org_id"]), "left")
    total = (F.col("sold_this_week") + F.col("sold_last_week")).cast("decimal(20,0)")
    daily = F.round(total / F.lit(14), 0).cast("long")
    return rows.select(
        *(["site_id"] if by_site else []), "sku", "org_id", F.coalesce("base_price", "price").alias("base_price"), "list_cost",
        "storage_type", "price_code", "cuisine", "category_code", "sold_this_week", "sold_last_week",
        daily.alias("daily_sold_qty"),
    ).distinct()
