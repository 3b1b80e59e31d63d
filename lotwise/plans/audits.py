"""Audits of past markdowns, stock and sales data.

They check published markdowns against what sold and against the rules of
their day, and how far the stock and sales tables can be trusted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, ensure_utc
from lotwise.operators.relational import current_lines
from lotwise.session import materialize, work_root
from lotwise.sources.publish import RunPublisher
from lotwise.sources.tables import SourceTables

#: Days after an order day for which the completeness of its sales is reported.
LAGS = 15


def _in_force(day: str | Column) -> Column:
    """Whether a rule with ``valid_from`` and ``valid_to`` holds on ``day``; null leaves a side open."""
    day = F.col(day) if isinstance(day, str) else day
    return ((F.col("valid_from").isNull() | (F.col("valid_from") <= day))
            & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))


def _markdowns(tables: SourceTables) -> DataFrame:
    return tables.published_markdowns.withColumn("day", F.to_date("run_at"))


def markdown_outcome(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Units each published recommendation sold from the day after its run to
    its ship-by date, or to yesterday, beside the sell-through it was given."""
    ensure_utc(spark)
    t, clock = SourceTables(spark, source_dir), RunClock.of(as_of)
    yesterday = date_lit(clock.day(-1))
    ship_by = F.date_add("day", F.col("days_to_ship"))
    recs = (_markdowns(t).withColumn("first", F.date_add("day", 1)).withColumn("last", F.least(ship_by, yesterday))
            .withColumn("complete", ship_by <= yesterday))
    # Many recommendations share a window, so each window is summed once.
    window = ["sku", "org_id", "first", "last"]
    windows = recs.select(*window).distinct().filter("first <= last")
    # Only the orders of recommended SKUs on the days of some window are read.
    span = windows.agg(F.min("first").alias("from"), F.max("last").alias("to"))
    keep = (F.col("payment_mode") == "F") & F.col("order_day").between(span.select("from").scalar(), span.select("to").scalar())
    daily = (current_lines(t.order_lines, keep, ["sku", "org_id", "order_day", "quantity"])
             .join(recs.select("sku").distinct(), "sku", "left_semi")
             .groupBy("sku", "org_id", "order_day").agg(F.sum("quantity").alias("units")))
    # The days are many more than the windows, by which Spark would judge their size and broadcast them.
    days = windows.withColumn("order_day", F.explode(F.sequence("first", "last"))).hint("merge")
    sold = days.join(daily, ["sku", "org_id", "order_day"]).groupBy(*window).agg(F.sum("units").alias("units_sold"))
    observed = F.greatest(F.datediff("last", "first") + 1, F.lit(0))
    return (recs.join(sold, window, "left").withColumn("days_observed", observed)
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
            .withColumn("realised", F.when((F.col("days_observed") > 0) & (F.col("qty_to_clear") > 0),
                                           F.col("units_sold") / F.col("qty_to_clear")))
            .select("rec_id", "run_at", "org_id", "sku", "qty_to_clear", "recent_discount", "discount", "sell_through",
                    "days_observed", "units_sold", "realised", "complete"))


def floor_breach_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Published promo prices below the SKU's floor of the day, per org and day.

    ``unqueued`` breaches are missing from the manual price-change queue, and
    ``needless`` rows are in it without a breach.  The breaching
    recommendations are published with their floors as ``breaches``.
    """
    ensure_utc(spark)
    t = SourceTables(spark, source_dir)
    recs = _markdowns(t).select("rec_id", "org_id", "day", "sku", "promo_price", "class")
    rules = t.dated_price_rules.filter((F.col("rule_type") == "floor") & F.col("floor_price").isNotNull())
    floors = (recs.select("sku", "day").distinct().join(rules, "sku").filter(_in_force("day"))
              .groupBy("sku", "day").agg(F.max_by("floor_price", "rule_id").alias("floor_price")))
    checked = materialize(recs.join(floors, ["sku", "day"], "left").withColumn(
        "breach", F.coalesce(F.col("promo_price") < F.col("floor_price"), F.lit(False))))
    pub = RunPublisher(spark, root or work_root(spark), "floor_breach_report")
    pub.write_parquet(checked.filter("breach").drop("breach"), "breaches")
    pub.commit()
    breach, queued = F.col("breach"), F.col("class") == "change"
    return checked.groupBy("org_id", "day").agg(
        F.count(F.lit(1)).alias("published"), F.count_if(breach).alias("breaches"),
        F.count_distinct(F.when(breach, F.col("sku"))).alias("skus"),
        F.count_if(breach & ~queued).alias("unqueued"), F.count_if(~breach & queued).alias("needless"),
        F.max(F.when(breach, F.col("floor_price") - F.col("promo_price"))).alias("largest_gap"))


def markdown_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published markdowns whose SKU was exempt, or whose category and price
    code were a restricted pair, on the day of their run."""
    ensure_utc(spark)
    t = SourceTables(spark, source_dir)
    recs = _markdowns(t).select("rec_id", "day", "org_id", "sku", "price_code")
    exemptions = t.price_rules.filter("rule_type = 'exempt'").select("sku", "valid_from", "valid_to")
    exempt = (recs.select("sku", "day").distinct().join(exemptions, "sku").filter(_in_force("day"))
              .select("sku", "day", F.lit(True).alias("exempt")).distinct())
    pairs = t.dated_price_rules.filter("rule_type = 'restrict'").select("category_id", "price_code", "valid_from", "valid_to")
    restricted = (recs.select("sku", "day", "price_code").distinct()
                  .join(t.products.select("sku", "category_id"), "sku").join(pairs, ["category_id", "price_code"])
                  .filter(_in_force("day")).select("sku", "day", "price_code", F.lit(True).alias("restricted")).distinct())
    return (recs.join(exempt, ["sku", "day"], "left").join(restricted, ["sku", "day", "price_code"], "left")
            .fillna(False, ["exempt", "restricted"]).filter("exempt or restricted")
            .select("rec_id", "day", "org_id", "sku", "exempt", "restricted"))


def exemption_calendar(spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2022, 5, 28),
                       last_day: dt.date = dt.date(2022, 10, 25)) -> DataFrame:
    """Seasonal exemption windows in force per SKU and day, and the day on
    which the last of them ends (null if one has no end)."""
    ensure_utc(spark)
    rules = SourceTables(spark, source_dir).price_rules.filter(
        "rule_type = 'exempt' and sku is not null and (valid_from is not null or valid_to is not null)")
    first, last = F.greatest("valid_from", date_lit(first_day)), F.least("valid_to", date_lit(last_day))
    # A window that ends before it starts is never in force.
    return (rules.select("sku", "valid_to", first.alias("first"), last.alias("last")).filter("first <= last")
            .withColumn("day", F.explode(F.sequence("first", "last"))).groupBy("sku", "day")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("until")))


def realised_expiry_waste(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units written off per warehouse, SKU and UTC month, net of units booked back."""
    ensure_utc(spark)
    expired = F.lower(F.trim("reason")) == "expired"
    month = F.trunc(F.to_date(F.timestamp_seconds("moved_epoch")), "month")
    return (SourceTables(spark, source_dir).disposal_moves.groupBy("warehouse_id", "sku", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("moves"), (-F.sum("quantity")).alias("units_written_off"),
                 F.sum(F.when(expired, -F.col("quantity")).otherwise(0)).alias("units_expired")))


def sales_completeness(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Share of an order day's paid units that were known 0 to 14 days later.

    Each version of a line counts from the end of the day it was made until the
    end of the day of the next version.  So it adds its units at one lag and
    takes them off at another, and running sums over the lags give the units
    known.  Copies of a version last no time and add nothing.
    """
    ensure_utc(spark)
    lines, clock = SourceTables(spark, source_dir).order_lines, RunClock.of(as_of)
    following = F.lead("updated_at").over(Window.partitionBy("line_id").orderBy("updated_at"))

    def lag(instant: str) -> Column:
        return F.least(F.greatest(F.datediff(F.to_date(instant), "order_day"), F.lit(0)), F.lit(LAGS))

    versions = (lines.select("line_id", "order_day", "quantity", "payment_mode", "updated_at", following.alias("next"))
                .filter("payment_mode = 'F'"))
    start = F.struct(lag("updated_at").alias("lag_days"), F.lit(1).alias("sign"))
    end = F.struct(lag("next").alias("lag_days"), F.lit(-1).alias("sign"))
    steps = F.when(F.col("next").isNull(), F.array(start)).otherwise(F.array(start, end))
    changes = materialize(versions.select("order_day", "quantity", F.explode(steps).alias("s"))
                          .groupBy("order_day", "s.lag_days")
                          .agg(F.sum(F.col("quantity") * F.col("s.sign")).alias("units"), F.sum("s.sign").alias("lines")))
    final = (changes.groupBy("order_day").agg(F.sum("units").alias("units_final"), F.sum("lines").alias("lines"))
             .filter("lines > 0").drop("lines"))
    so_far = Window.partitionBy("order_day").orderBy("lag_days")
    return (final.withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(LAGS - 1))))
            .filter(F.date_add("order_day", F.col("lag_days")) < date_lit(clock.today))
            .join(changes.drop("lines"), ["order_day", "lag_days"], "left")
            .withColumn("units_known", F.sum(F.coalesce("units", F.lit(0))).over(so_far))
            .select("order_day", "lag_days", "units_known", "units_final",
                    F.try_divide("units_known", "units_final").alias("share")))


def stock_reconciliation(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Units in the warehouse log against the latest stock snapshot of each site, per SKU."""
    ensure_utc(spark)
    t, today = SourceTables(spark, source_dir), date_lit(RunClock.of(as_of).today)
    stock = t.stock_snapshots.filter(F.col("day") <= today)
    latest = stock.groupBy("site_id").agg(F.max("day").alias("day"))
    snapshots = (stock.join(latest, ["site_id", "day"]).groupBy("sku", "site_id", "day")
                 .agg(F.max("available_qty").alias("snapshot_units")))
    moved = F.to_date(F.timestamp_seconds("moved_epoch"))
    log = (t.inventory_moves.withColumnRenamed("warehouse_id", "site_id").join(latest, "site_id", "left")
           .withColumn("day", F.coalesce("day", today)).filter(moved <= F.col("day")).groupBy("sku", "site_id", "day")
           .agg(F.sum(F.col("quantity") + F.col("allocated_qty")).alias("log_units")))
    return (snapshots.join(log, ["sku", "site_id", "day"], "full")
            .select("sku", "site_id", "day", "snapshot_units", "log_units",
                    (F.coalesce("log_units", F.lit(0)) - F.coalesce("snapshot_units", F.lit(0))).alias("difference")))
