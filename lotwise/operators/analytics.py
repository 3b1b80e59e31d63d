"""Analytics over the markdown domain: days of inventory by org, FEFO
waste, exposure quantiles, promotion sales lift and a weekly demand model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, safe_divide, utc_date_of_epoch
from lotwise.operators.inventory import latest_site_stock


def org_days_of_inventory(snapshots: DataFrame, sites: DataFrame, run_rate: DataFrame,
                          clock: RunClock) -> DataFrame:
    """Stock at an org's active sites over its trailing run rate, per (sku, org).

    ``sites`` is ``active_sites``; ``run_rate`` is ``sku_run_rate``.
    """
    site_org = sites.select("site_id", "org_id")
    stock = latest_site_stock(snapshots, clock.today, sites).join(site_org, "site_id")
    per_org = stock.groupBy("sku", "org_id").agg(F.sum("available_qty").alias("stock"))
    out = per_org.join(run_rate.select("sku", "org_id", "run_rate"), ["sku", "org_id"], "left")
    return out.withColumn("doi", safe_divide("stock", "run_rate"))


def doi_quantiles(doi: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of DOI per department.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    large department is summarised map-side; its rank error is at most
    ``n / accuracy``.
    """
    rows = doi.filter(F.col("doi").isNotNull()).join(
        products.select("sku", F.substring("category_code", 1, 2).alias("department")), "sku", "left")
    q = F.percentile_approx("doi", [0.5, 0.9], accuracy)
    return (rows.groupBy("department").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("department", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def fefo_expected_waste(lots: DataFrame, sites: DataFrame, run_rate: DataFrame) -> DataFrame:
    """Expected unsold units per lot when a warehouse sells a SKU's lots
    first-expired-first-out at the org's run rate.

    With demand ``D_i = rate * days_left_i`` before lot ``i``'s ship-by and
    ``S_i = min(S_{i-1} + q_i, D_i)``, unrolling gives
    ``S_i = Q_i + min(0, min_{j<=i}(D_j - Q_j))`` where ``Q`` is the running
    total of ``q``.  That is a running sum and a running minimum: two window
    aggregates instead of a sequential loop.  Each window partition is one
    (warehouse, sku) with one row per distinct expiry.
    """
    org = sites.select("warehouse_id", "org_id")
    rows = lots.join(org, "warehouse_id", "left").join(
        run_rate.select("sku", "org_id", F.col("run_rate").alias("_rate")), ["sku", "org_id"], "left")
    rows = rows.withColumns({
        "rate": F.coalesce("_rate", F.lit(0.0)),
        "_qty": F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(F.lit(0)).cast("double"),
    })
    rows = rows.withColumn("_demand", F.col("rate") * F.col("days_left"))
    w = Window.partitionBy("warehouse_id", "sku").orderBy("expire_epoch") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Column names are matched without regard to case, so the running
    # values get names of their own rather than upper-case twins.
    rows = rows.withColumn("_cum_qty", F.sum("_qty").over(w))
    rows = rows.withColumn("_gap", F.least(F.min(F.col("_demand") - F.col("_cum_qty")).over(w), F.lit(0.0)))
    rows = rows.withColumn("_sold_through", F.col("_cum_qty") + F.col("_gap"))
    prev = F.lag("_sold_through", 1, 0.0).over(Window.partitionBy("warehouse_id", "sku").orderBy("expire_epoch"))
    rows = rows.withColumn("expected_sold", F.col("_sold_through") - prev)
    rows = rows.withColumn("expected_waste", F.col("_qty") - F.col("expected_sold"))
    return rows.select("warehouse_id", "sku", "expire_epoch", "org_id", "quantity", "days_left", "rate",
                       "expected_sold", "expected_waste")


def promotion_days(promotions: DataFrame, prices: DataFrame, first, last) -> DataFrame:
    """(sku, org, UTC day) on which a live promotion of the pair runs,
    within [first, last].  Each promotion expands over its own days only."""
    live = promotions.filter(F.col("status") != "cancelled").join(
        prices.select("price_id", "sku", "org_id"), "price_id")
    start = utc_date_of_epoch("start_epoch")
    end = F.when(F.col("end_epoch").isNull(), date_lit(last)) \
        .otherwise(utc_date_of_epoch(F.col("end_epoch") - F.lit(1)))
    lo, hi = F.greatest(start, date_lit(first)), F.least(end, date_lit(last))
    days = live.filter(lo <= hi).select("sku", "org_id", F.explode(F.sequence(lo, hi)).alias("day"))
    return days.distinct()


def markdown_sales_lift(current: DataFrame, promotions: DataFrame, prices: DataFrame,
                        clock: RunClock, first: dt.date) -> DataFrame:
    """Paid daily units on promoted days against the same weekdays without a
    promotion, per (sku, org), from ``first`` to the day before T.

    Days without sales count as zero: totals and day counts per weekday are
    enough, so no pair-by-day grid is built.  ``base_daily_units`` weights the
    other days' mean of each weekday by the promoted days on it.  Weekdays on
    which the pair was always promoted have nothing to compare with and stay
    out of both means; a pair without any other weekday has NULL means and a
    NULL ``lift``, as has one whose base mean is 0.
    """
    last = clock.day(-1)
    pair = ["sku", "org_id"]
    sales = (current.filter((F.col("payment_mode") == "F")
                            & F.col("order_day").between(date_lit(first), date_lit(last)))
             .groupBy(*pair, F.col("order_day").alias("day")).agg(F.sum("quantity").alias("units")))
    promo = promotion_days(promotions, prices, first, last)
    by_weekday = [*pair, F.weekday("day").alias("weekday")]
    promo_days = promo.groupBy(*by_weekday).agg(F.count(F.lit(1)).alias("promo_days"))
    totals = (sales.join(promo.withColumn("_p", F.lit(True)), [*pair, "day"], "left").groupBy(*by_weekday)
              .agg(F.sum("units").alias("_all"),
                   F.sum(F.when(F.col("_p"), F.col("units")).otherwise(F.lit(0))).alias("promo_units")))
    days = [(last - dt.timedelta(days=i)).weekday() for i in range((last - first).days + 1)]
    length = F.array(*[F.lit(days.count(i)) for i in range(7)])
    # Every promoted pair is reported, including one that sold nothing.
    each = promo_days.join(totals, [*pair, "weekday"], "left").fillna(0, ["_all", "promo_units"])
    each = each.withColumns({
        "base_days": F.get(length, F.col("weekday")) - F.col("promo_days"),
        "base_units": F.col("_all") - F.col("promo_units"),
    })
    compared = F.col("base_days") > 0
    out = each.groupBy(*pair).agg(
        *[F.sum(c).alias(c) for c in ("promo_days", "base_days", "promo_units", "base_units")],
        F.sum(F.when(compared, F.col("promo_days"))).alias("_days"),
        F.sum(F.when(compared, F.col("promo_units"))).alias("_units"),
        F.sum(F.when(compared, F.col("promo_days") * F.col("base_units") / F.col("base_days"))).alias("_base"))
    out = out.withColumns({
        "promo_daily_units": F.col("_units") / F.col("_days"),
        "base_daily_units": F.col("_base") / F.col("_days"),
    })
    return out.select(*pair, "promo_days", "base_days", "promo_units", "base_units",
                      "promo_daily_units", "base_daily_units",
                      (safe_divide("promo_daily_units", "base_daily_units") - F.lit(1.0)).alias("lift"))


FORECAST_FEATURES = ["lag1", "hist_mean", "hist_n", "hist_last", "sku_mean"]


def demand_features(forecasts: DataFrame) -> DataFrame:
    """Per forecast row, features known before its week's sales: last week's
    figure, and the mean, count and latest of the earlier weeks' sales of
    the same (sku, site), plus the SKU's mean over earlier weeks.

    Windows are per (sku, site) with one row per week, or per SKU over the
    pre-aggregated weekly totals, so they stay small.
    """
    rows = forecasts.dropDuplicates(["sku", "site_id", "week_start"])
    w = Window.partitionBy("sku", "site_id").orderBy("week_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "hist_mean": F.avg("sold_this_week").over(w),
        "hist_n": F.count("sold_this_week").over(w).cast("double"),
        "hist_last": F.last("sold_this_week", ignorenulls=True).over(w),
    })
    weekly = rows.groupBy("sku", "week_start").agg(F.sum("sold_this_week").alias("_s"),
                                                    F.count("sold_this_week").alias("_c"))
    ws = Window.partitionBy("sku").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    weekly = weekly.withColumn("sku_mean", safe_divide(F.sum("_s").over(ws), F.sum("_c").over(ws)))
    rows = rows.join(weekly.select("sku", "week_start", "sku_mean"), ["sku", "week_start"], "left")
    fallback = F.coalesce("hist_mean", "sku_mean", F.lit(0.0))
    return rows.withColumns({
        "lag1": F.coalesce(F.col("sold_last_week").cast("double"), F.col("hist_last").cast("double"), fallback),
        "hist_mean": fallback,
        "hist_last": F.coalesce(F.col("hist_last").cast("double"), fallback),
        "sku_mean": F.coalesce("sku_mean", fallback),
    })


def weekly_demand_forecast(forecasts: DataFrame, target_week) -> DataFrame:
    """Predict ``target_week``'s local sales per (sku, site) with a linear
    model trained on the earlier weeks (Spark MLlib, distributed training).

    The target week's own sales never enter the features.  The normal-equation
    solver is deterministic: the same training rows give the same model.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = demand_features(forecasts)
    week = date_lit(target_week)
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    train = assembler.transform(
        feats.filter((F.col("week_start") < week) & F.col("sold_this_week").isNotNull())
        .withColumn("label", F.col("sold_this_week").cast("double")))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                             solver="normal").fit(train)
    target = assembler.transform(feats.filter(F.col("week_start") == week))
    pred = model.transform(target)
    return pred.select("sku", "site_id", "week_start",
                       F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_units"))
