"""Analytics jobs over the source tables.

Each function takes a session and a folder of source tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, ensure_utc
from lotwise.operators import analytics, demand, inventory, promotions
from lotwise.operators.relational import current_lines
from lotwise.plans.expiry import ExpiryRun
from lotwise.sources.tables import SourceTables

LINE_COLUMNS = ["line_id", "updated_at", "sku", "org_id", "order_id", "order_day", "delivery_day",
                "quantity", "payment_mode", "department"]


def _setup(spark: SparkSession, source_dir: str, as_of=None):
    ensure_utc(spark)
    return SourceTables(spark, source_dir), RunClock.of(as_of)


def _paid_since(tables: SourceTables, first, last=None) -> DataFrame:
    """Current paid lines ordered in [first, last]."""
    keep = (F.col("payment_mode") == "F") & (F.col("order_day") >= date_lit(first))
    if last is not None:
        keep = keep & (F.col("order_day") <= date_lit(last))
    return current_lines(tables.order_lines, keep, LINE_COLUMNS)


def stock_daily_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day change of available units per SKU and site."""
    t, _ = _setup(spark, source_dir)
    return inventory.stock_daily_changes(t.stock_snapshots)


def lot_expiry_calendar(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Lots and units expiring per warehouse and local day over two weeks."""
    t, clock = _setup(spark, source_dir, as_of)
    return inventory.lot_expiry_calendar(t.lot_placements, t.sites, t.inventory_moves, clock)


def _run_rate(t: SourceTables, clock: RunClock) -> DataFrame:
    return demand.sku_run_rate(_paid_since(t, clock.day(-28), clock.day(-1)), clock)


def sku_run_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Trailing 28-day paid run rate per SKU and org."""
    t, clock = _setup(spark, source_dir, as_of)
    return _run_rate(t, clock)


def _org_doi(t: SourceTables, clock: RunClock) -> DataFrame:
    return analytics.org_days_of_inventory(t.stock_snapshots, inventory.active_sites(t.sites),
                                           _run_rate(t, clock), clock)


def org_days_of_inventory(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Days of inventory per SKU and org from active-site stock."""
    t, clock = _setup(spark, source_dir, as_of)
    return _org_doi(t, clock)


def doi_quantiles_approx(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of DOI per department."""
    t, clock = _setup(spark, source_dir, as_of)
    return analytics.doi_quantiles(_org_doi(t, clock), t.products)


def stockout_days(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Days shown unavailable per SKU and org over the last two weeks."""
    t, clock = _setup(spark, source_dir, as_of)
    calendar = demand.availability_calendar(t.availability_log, t.sites, days=(clock.day(-13), clock.today))
    return demand.stockout_days(calendar, clock)


def fefo_expected_waste(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Expected unsold units per lot under first-expired-first-out selling."""
    t, clock = _setup(spark, source_dir, as_of)
    lots = ExpiryRun(spark, t, clock).lots
    return analytics.fefo_expected_waste(lots, inventory.active_sites(t.sites), _run_rate(t, clock))


def top_selling_skus(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Ten best-selling SKUs by paid units per org over seven days."""
    t, clock = _setup(spark, source_dir, as_of)
    return demand.top_selling_skus(_paid_since(t, clock.day(-7), clock.day(-1)), clock)


def department_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid units, lines and SKUs per department, org and order day."""
    t, _ = _setup(spark, source_dir)
    keep = F.col("payment_mode") == "F"
    return demand.department_daily_sales(current_lines(t.order_lines, keep, LINE_COLUMNS))


def order_reach_approx(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Approximate distinct paid orders per SKU and org over 28 days."""
    t, clock = _setup(spark, source_dir, as_of)
    return demand.order_reach_approx(_paid_since(t, clock.day(-28), clock.day(-1)), clock)


def heavy_skus_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs dominating the order-line feed, with their share of its rows."""
    t, _ = _setup(spark, source_dir)
    return demand.heavy_skus(t.order_lines.select("sku"))


def promotion_activity_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active promotions, SKUs and mean discount per org and day."""
    t, clock = _setup(spark, source_dir, as_of)
    return promotions.promotion_activity_daily(t.promotions, t.prices, clock)


def promotion_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of promotions on one price record with overlapping run times."""
    t, _ = _setup(spark, source_dir)
    return promotions.promotion_overlaps(t.promotions)


def markdown_sales_lift(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Paid daily units on promoted days against the same weekdays without a
    promotion per SKU and org, over the whole order history."""
    t, clock = _setup(spark, source_dir, as_of)
    first = t.order_lines.agg(F.min("order_day")).first()[0] or clock.day(-1)
    lines = _paid_since(t, first, clock.day(-1))
    return analytics.markdown_sales_lift(lines, t.promotions, t.prices, clock, first)


def weekly_demand_forecast(spark: SparkSession, source_dir: str, target_week=None) -> DataFrame:
    """Predicted local sales of the latest forecast week per SKU and site."""
    import datetime as dt

    t, _ = _setup(spark, source_dir)
    week = target_week or dt.date(2022, 7, 26)
    return analytics.weekly_demand_forecast(t.forecasts, week)
