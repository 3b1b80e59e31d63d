"""What past sales, markdowns and stock-outs led to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, utc_date_of_epoch
from lotwise.operators.demand import units_by_day
from lotwise.operators.relational import as_of_join, deal

PAIR = ["sku", "org_id"]


def _month(at: Column) -> Column:
    return F.trunc(at, "month")


def discounts_in_force(instants: DataFrame, promotions: DataFrame, prices: DataFrame) -> DataFrame:
    """``instants`` (``sku``, ``org_id``, ``placed_at``) with the discount that
    held then, null if there was none.

    Of several promotions the latest to start counts, of those the highest
    discount.  Promotions with an end are looked up by the days they cover.  Those
    without one stay in force until the next such promotion starts, so they take
    an as-of join and are never spread over days.
    """
    live = (promotions.filter("status != 'cancelled'").join(prices.select("price_id", *PAIR), "price_id")
            .select(*PAIR, F.timestamp_seconds("start_epoch").alias("start"), F.timestamp_seconds("end_epoch").alias("end"),
                    "discount_pct"))
    ended = (live.filter("end > start")
             .withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end")))))
    newest = F.max(F.struct("start", "discount_pct"))
    closed = (instants.withColumn("day", F.to_date("placed_at")).join(ended, [*PAIR, "day"])
              .filter("start <= placed_at AND end > placed_at").groupBy(*PAIR, "placed_at").agg(newest.alias("closed")))
    lasting = live.filter("end IS NULL").groupBy(*PAIR, "start").agg(F.max("discount_pct").alias("discount_pct"))
    found = as_of_join(instants, lasting.withColumn("since", F.col("start")), PAIR, "placed_at", "since",
                       ["start", "discount_pct"], _month)
    best = F.greatest("closed", F.when(F.col("start").isNotNull(), F.struct("start", "discount_pct")))
    return (found.join(closed, [*PAIR, "placed_at"], "left")
            .select(*PAIR, "placed_at", best["discount_pct"].alias("discount")))


def daily_costs(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean cost per SKU, org and day over the org's ``sites``."""
    return (snapshots.filter("avg_cost IS NOT NULL").dropDuplicates(["sku", "site_id", "day"])
            .join(sites.select("site_id", "org_id"), "site_id").groupBy(*PAIR, "day").agg(F.avg("avg_cost").alias("unit_cost")))


def realised_margin(lines: DataFrame, current_prices: DataFrame, promotions: DataFrame, prices: DataFrame,
                    costs: DataFrame) -> DataFrame:
    """Revenue, markdowns and cost of paid ``lines`` per (sku, org), at the
    discount in force when each was placed and the cost of its order day.

    Lines shrink to one row per day and discount before their cost is looked up,
    so a hot SKU brings no more rows than others.
    """
    instants = lines.filter("org_id IS NOT NULL").select(*PAIR, "placed_at").distinct()
    sold = (lines.join(discounts_in_force(instants, promotions, prices), [*PAIR, "placed_at"], "left")
            .groupBy(*PAIR, "order_day", F.coalesce("discount", F.lit(0.0)).alias("discount")).agg(F.sum("quantity").alias("units")))
    valued = as_of_join(sold, costs, PAIR, "order_day", "day", ["unit_cost"], _month)
    list_price = current_prices.select(*PAIR, F.coalesce("base_price", "price").alias("list_price"))
    valued = valued.join(list_price, PAIR, "left")

    def total(value: Column) -> Column:
        known = F.col("list_price").isNotNull() & F.col("unit_cost").isNotNull()
        return F.coalesce(F.sum(F.when(known, F.col("units") * value)), F.lit(0))

    price, off = F.col("list_price"), F.col("discount")
    return (valued.groupBy(*PAIR).agg(
        F.sum("units").alias("units"), total(F.lit(1)).cast("long").alias("valued_units"),
        total(price * (100 - off) / 100).alias("revenue"), total(price * off / 100).alias("markdown"),
        total(F.col("unit_cost")).alias("cost")).withColumn("margin", 1 - F.try_divide("cost", "revenue")))


def missed_markdowns(disposals: DataFrame, published: DataFrame) -> DataFrame:
    """The last markdown before each disposal of expired stock, from the first published run on."""
    first_run = published.agg(F.min("run_at")).scalar()
    moved = F.timestamp_seconds("moved_epoch")
    thrown = (disposals.filter((F.lower(F.trim("reason")) == "expired") & (F.col("quantity") < 0) & (moved >= first_run))
              .select("move_id", "warehouse_id", "sku", moved.alias("moved_at"), (-F.col("quantity")).alias("units")))
    runs = (published.groupBy("warehouse_id", "sku", "run_at").agg(F.max("discount").alias("last_discount"))
            .withColumn("last_run_at", F.col("run_at")))
    found = as_of_join(thrown, runs, ["warehouse_id", "sku"], "moved_at", "run_at", ["last_run_at", "last_discount"], _month)
    day = F.to_date("moved_at")
    return found.select("move_id", "warehouse_id", "sku", day.alias("day"), "units", "last_run_at", "last_discount",
                        F.datediff(day, F.to_date("last_run_at")).alias("days_since"))


def lost_sales(calendar: DataFrame, lines: DataFrame, clock: RunClock) -> DataFrame:
    """Units missing on days out of stock, against the mean of the days in stock.

    A day counts as out if all snapshots that govern it say so.  Days on which
    nothing was recorded count neither way.
    """
    days = (calendar.filter((F.col("day") < date_lit(clock.today)) & F.col("available").isNotNull())
            .groupBy(*PAIR, "day").agg((F.count_if(F.col("available") != 0) == 0).alias("out")))
    daily = units_by_day(lines).withColumnRenamed("order_day", "day")
    seen = days.join(daily, [*PAIR, "day"], "left")
    out, units = F.col("out"), F.coalesce("units", F.lit(0))
    sums = seen.groupBy(*PAIR).agg(
        F.count_if(out).alias("days_out"), F.sum(F.when(out, units).otherwise(0)).alias("units_out"),
        F.count_if(~out).alias("days_in"), F.sum(F.when(~out, units).otherwise(0)).alias("units_in"))
    missing = F.try_divide(F.col("units_in") * F.col("days_out") - F.col("units_out") * F.col("days_in"), "days_in")
    return sums.filter("days_out > 0").withColumn("lost_units", F.when(missing < 0, 0.0).otherwise(missing))


def shelf_outages(log: DataFrame) -> DataFrame:
    """Each outage of a SKU in an org: ``out_at``, and ``back_at`` when it was next in stock.

    Snapshots of one instant say out of stock only if all do.  Windows hold one
    row per recorded instant, however many snapshots there are.
    """
    instants = (log.filter("available IS NOT NULL").groupBy(*PAIR, "recorded_at")
                .agg((F.count_if(F.col("available") != 0) == 0).alias("out")))
    by_time = Window.partitionBy(*PAIR).orderBy("recorded_at")
    from_last = Window.partitionBy(*PAIR).orderBy(F.desc("recorded_at"))
    return (instants.withColumn("was_out", F.coalesce(F.lag("out").over(by_time), F.lit(False)))
            .withColumn("back_at", F.min(F.when(~F.col("out"), F.col("recorded_at"))).over(from_last))
            .filter("out AND NOT was_out").select(*PAIR, F.col("recorded_at").alias("out_at"), "back_at"))


def outage_losses(outages: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold in the day before each outage and during it, and those it cost.

    The units sold in a stretch of time are the difference of two running totals.
    A running total is made of whole days, one row each, and of the lines of its
    own day in order of time.  So the lines of a stretch are never gathered, and
    each line is sorted once.
    """
    ends = {"day_before": F.col("out_at") - F.expr("INTERVAL 24 HOURS"), "out": F.col("out_at"),
            "back": F.coalesce("back_at", F.lit("9999-01-01").cast("timestamp"))}
    # Sales count until just before each end.
    asked = outages.select("*", F.explode(F.array(*[
        F.struct(F.lit(name).alias("end"), (at - F.expr("INTERVAL 1 MICROSECOND")).alias("at")) for name, at in ends.items()])).alias("e"))
    sold = lines.filter("sku IS NOT NULL AND org_id IS NOT NULL").select(*PAIR, F.col("placed_at").alias("at"), F.col("quantity").alias("units"))
    both = (sold.unionByName(asked.select(*PAIR, "e.at", F.struct("out_at", "back_at", "e.end").alias("asked")), allowMissingColumns=True)
            .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (both.groupBy(*PAIR, "day").agg(F.sum("units").alias("units"))
            .select(*PAIR, "day", F.sum("units").over(earlier).alias("before")))
    so_far = Window.partitionBy(*PAIR, "day").orderBy("at")
    found = (deal(both, *PAIR, "day").withColumn("today", F.sum("units").over(so_far)).filter("asked IS NOT NULL")
             .join(days, [*PAIR, "day"], "left")
             .select(*PAIR, "asked.*", (F.coalesce("before", F.lit(0)) + F.coalesce("today", F.lit(0))).alias("total")))

    def until(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("end") == name, F.col("total"))), F.lit(0))

    sums = found.groupBy(*PAIR, "out_at", "back_at").agg(
        (until("out") - until("day_before")).alias("units_before"), (until("back") - until("out")).alias("units_during"))
    hours = (F.unix_micros("back_at") - F.unix_micros("out_at")) / 3.6e9
    lost = F.col("units_before") * hours / 24 - F.col("units_during")
    return sums.withColumn("lost_units", F.when(lost < 0, 0.0).otherwise(lost))


def run_rate_backtest(lines: DataFrame, cutoffs: Sequence[dt.date], weight: float = 0.1) -> DataFrame:
    """Error of three run rates in the week after each cutoff, for slow sellers and others.

    ``smoothed`` moves by ``weight`` of the way to each day's units.  Unrolled,
    that is a sum in which a day counts less by its age, so days can be added up
    in any order and no history is read in sequence.
    """
    daily = units_by_day(lines).withColumn("cutoff", F.explode(F.array(*map(date_lit, cutoffs))))
    age, units = F.datediff("cutoff", "order_day"), F.col("units")

    def over(days: Column, value: Column = units) -> Column:
        return F.coalesce(F.sum(F.when(days, value)), F.lit(0))

    pairs = daily.groupBy("cutoff", *PAIR).agg(
        F.count_if(age > 0).alias("days_before"), F.count_if(age.between(1, 28)).alias("recent_days"),
        F.coalesce(F.try_divide(over(age.between(1, 3)), F.count_if(age.between(1, 3))), F.lit(0.0)).alias("recent"),
        (over(age.between(1, 28)) / 28).alias("four_weeks"),
        over(age > 0, units * weight * F.pow(F.lit(1 - weight), age - 1)).alias("smoothed"),
        over(age.between(-6, 0)).alias("sold")).filter("days_before > 0")
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).cast("double").alias("rate"))
                                  for m in ("recent", "four_weeks", "smoothed")]))
    error = 7 * F.col("m.rate") - F.col("sold")
    return (pairs.select("cutoff", "sold", (F.col("recent_days") < 4).alias("slow"), methods.alias("m"))
            .groupBy("cutoff", "m.method", "slow").agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(error)).alias("mean_abs_error"),
                                                       F.avg(error).alias("bias")))


def price_response(lines: DataFrame, promotions: DataFrame, prices: DataFrame, products: DataFrame,
                   first: dt.date, last: dt.date) -> DataFrame:
    """How a SKU's sales, relative to their mean, rise with its discount in percent.

    The slopes are least-squares fits over one point per SKU, org and day.  Days
    without sales or discount add nothing to the sums of products, so only the
    others are ever rows.  The response leans on the department's slope the more,
    the less the SKU's own discounts varied.
    """
    days = (last - first).days + 1
    daily = units_by_day(lines.filter(F.col("order_day").between(date_lit(first), date_lit(last)) & F.col("org_id").isNotNull()))
    means = daily.groupBy(*PAIR).agg((F.sum("units") / days).alias("mean")).filter("mean > 0")
    start, end = utc_date_of_epoch("start_epoch"), utc_date_of_epoch(F.col("end_epoch") - 1)
    since, until = F.greatest(start, date_lit(first)), F.least(end, date_lit(last))
    off = (promotions.filter("status != 'cancelled'").join(prices.select("price_id", *PAIR), "price_id").filter(since <= until)
           .select(*PAIR, F.explode(F.sequence(since, until)).alias("order_day"), "discount_pct")
           .groupBy(*PAIR, "order_day").agg(F.coalesce(F.max("discount_pct"), F.lit(0.0)).alias("x")))
    points = off.join(daily, [*PAIR, "order_day"], "left").join(means, PAIR)
    x, y = F.col("x"), F.coalesce("units", F.lit(0)) / F.col("mean")
    varies = (F.max("x") != F.min("x")) | ((F.count(F.lit(1)) < days) & (F.max(F.abs("x")) > 0))
    # The mean of y is 1, so the products of the deviations add up to sum(xy) - sum(x).
    sums = points.groupBy(*PAIR).agg(
        F.when(varies, F.sum(x * y) - F.sum(x)).otherwise(0.0).alias("xy"),
        F.when(varies, F.sum(x * x) - F.sum(x) * F.sum(x) / days).otherwise(0.0).alias("xx"))
    skus = (means.join(sums, PAIR, "left").groupBy("sku").agg(F.coalesce(F.sum("xy"), F.lit(0.0)).alias("xy"), F.coalesce(F.sum("xx"), F.lit(0.0)).alias("xx"))
            .join(products.select("sku", F.substring("category_code", 1, 2).alias("department")), "sku", "left"))
    whole = skus.groupBy(F.col("department").alias("of")).agg(
        F.try_divide(F.sum("xy"), F.sum("xx")).alias("department_slope"), F.avg(F.when(F.col("xx") > 0, F.col("xx"))).alias("typical"))
    trust = F.col("xx") / (F.col("xx") + F.col("typical"))
    own = F.try_divide("xy", "xx")
    return (skus.join(whole, F.col("department").eqNullSafe(F.col("of")))
            .select("sku", "department", own.alias("own_slope"), "department_slope",
                    F.coalesce(trust * own + (1 - trust) * F.col("department_slope"), "department_slope").alias("response")))
