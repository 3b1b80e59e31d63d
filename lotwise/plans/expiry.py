"""The expiry-control job: chilled lots whose stock will outlast the days
left to ship get an alert, an amount to clear and a markdown, published as
a review table and a lightning-deal upload file.

``ExpiryRun`` builds the plan lazily for one run instant.  The order-line
feed is read once: one current-lines frame covers both the three sales
days and the bookings from yesterday on.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import Policies, Publishing, RunClock
from lotwise.functions import date_lit, ensure_utc
from lotwise.operators import demand, expiry, inventory, pricing
from lotwise.operators.relational import current_lines
from lotwise.session import materialize, work_root
from lotwise.sources.publish import RunPublisher
from lotwise.sources.tables import SourceTables

JOB = "expiry_control"

ORDER_COLUMNS = ["line_id", "updated_at", "sku", "org_id", "order_day", "quantity", "payment_mode",
                 "storage_type", "department"]

POSITION_COLUMNS = ["sku", "warehouse_id", "expire_epoch", "org_id", "catalog_site_id", "price_id",
                    "booking_day", "quantity", "booking", "run_rate", "available_qty", "days_left",
                    "shelf_life", "outbound_limit", "base_price", "list_cost", "avg_cost"]

EXPOSURE_COLUMNS = ["sku", "warehouse_id", "expire_epoch", "org_id", "catalog_site_id", "price_id",
                    "booking_day", "quantity", "booking", "running_total"]

DOI_COLUMNS = ["sku", "warehouse_id", "expire_epoch", "org_id", "catalog_site_id", "price_id",
               "booking_day", "quantity", "available_qty", "run_rate", "doi"]

ALERT_COLUMNS = ["sku", "warehouse_id", "expire_epoch", "org_id", "catalog_site_id", "price_id",
                 "booking_day", "days_left", "running_total", "doi", "alert", "amount_to_clear"]

MARKDOWN_COLUMNS = ["sku", "warehouse_id", "expire_epoch", "org_id", "catalog_site_id", "price_id",
                    "booking_day", "alert", "amount_to_clear", "cost", "gm", "discount", "promo_price"]


class ExpiryRun:
    """The expiry-control plan for one run instant."""

    def __init__(self, spark: SparkSession, source_dir: str | SourceTables, as_of=None,
                 policies: Policies = Policies(), publishing: Publishing | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.tables = source_dir if isinstance(source_dir, SourceTables) else SourceTables(spark, source_dir)
        self.clock = RunClock.of(as_of)
        self.policies = policies
        self.policy = policies.expiry
        self.publishing = publishing or policies.publishing

    @cached_property
    def sites(self) -> DataFrame:
        return inventory.active_sites(self.tables.sites)

    @cached_property
    def catalog(self) -> DataFrame:
        t = self.tables
        # Read by both the run rate and the lot positions: computed once.
        return materialize(expiry.sku_catalog(t.stock_snapshots, t.products, t.categories, t.sites,
                                              t.prices, self.clock, self.policy))

    @cached_property
    def lots(self) -> DataFrame:
        t = self.tables
        return materialize(inventory.shippable_lots(t.lot_placements, t.products, t.sites,
                                                    t.inventory_moves, self.clock, self.policy))

    @cached_property
    def current_lines(self) -> DataFrame:
        p, c = self.policy, self.clock
        keep = ((F.col("payment_mode") == "F") & (F.col("storage_type") == p.storage_type)
                & (F.col("department") == p.department)
                & (F.col("order_day") >= date_lit(c.day(-p.sales_days))))
        return materialize(current_lines(self.tables.order_lines, keep, ORDER_COLUMNS))

    @cached_property
    def sales(self) -> DataFrame:
        p = self.policy
        return demand.daily_sales(self.current_lines, self.clock, p.sales_days, p.department, p.storage_type)

    @cached_property
    def calendar(self) -> DataFrame:
        return demand.availability_calendar(self.tables.availability_log, self.tables.sites,
                                            self.policy.availability_since)

    @cached_property
    def bookings(self) -> DataFrame:
        p = self.policy
        return demand.daily_bookings(self.current_lines, self.clock, p.department, p.storage_type)

    @cached_property
    def sales_with_availability(self) -> DataFrame:
        p, c, t = self.policy, self.clock, self.tables
        governing = demand.availability_calendar(t.availability_log, t.sites, p.availability_since, (c.day(-p.sales_days), c.day(-1)))
        return demand.sales_with_availability(self.sales, governing)

    @cached_property
    def run_rate(self) -> DataFrame:
        lot_orgs = (self.lots.join(self.sites.select("warehouse_id", "org_id"), "warehouse_id")
                    .select("sku", "org_id").distinct())
        stocked = self.catalog.filter(F.col("available_qty") > 0).select("sku", "org_id").distinct()
        return demand.in_stock_run_rate(self.sales_with_availability, lot_orgs, stocked)

    @cached_property
    def positions(self) -> DataFrame:
        """Lot positions with every column later steps report."""
        return expiry.lot_positions(self.lots, self.sites, self.catalog, self.bookings, self.run_rate, self.policy)

    @cached_property
    def exposure(self) -> DataFrame:
        return expiry.cumulative_exposure(self.positions)

    @cached_property
    def alerts(self) -> DataFrame:
        return expiry.expiry_alerts(expiry.days_of_inventory(self.exposure, self.policy))

    @cached_property
    def markdowns(self) -> DataFrame:
        return expiry.expiry_markdown(self.alerts, self.policy)

    @cached_property
    def exemptions(self) -> DataFrame:
        return pricing.sku_exemptions(self.tables.price_rules, self.clock)

    @cached_property
    def restrictions(self) -> DataFrame:
        return pricing.restrict_rules(self.tables.price_rules)

    @cached_property
    def review(self) -> DataFrame:
        return expiry.expiry_review(self.markdowns, self.tables.sites, self.exemptions, self.restrictions,
                                    self.policy)

    def upload(self, review: DataFrame | None = None) -> DataFrame:
        return expiry.expiry_upload(self.review if review is None else review, self.publishing)

    def publish(self, root: str | None = None) -> DataFrame:
        """Write snapshots, the full report, the review table and the upload
        CSV, then commit; return the upload rows as published.

        Each output is read back for the next one, so nothing is computed twice.
        """
        root = root or work_root(self.spark)
        pub = RunPublisher(self.spark, root, JOB, self.clock)
        read = self.spark.read.parquet
        self.sales_with_availability = read(pub.write_parquet(self.sales_with_availability, "sales_with_availability"))
        self.run_rate = read(pub.write_parquet(self.run_rate, "run_rates"))
        report = read(pub.write_parquet(self.review, "full_report"))
        pub.write_parquet(report.filter(F.col("alert") == "Y").select(*expiry.ALERT_VIEW_COLUMNS),
                          "alert_view")
        pub.write_parquet(self._review_table(report), "review_table")
        upload = self.upload(report)
        pub.write_csv(upload, "upload_feed", single_file=True)
        pub.commit()
        self.last_run = pub
        return upload

    def _review_table(self, report: DataFrame) -> DataFrame:
        """The alert view plus the upload columns, side by side per row."""
        p = self.publishing
        rows = report.filter(F.col("alert") == "Y")
        return rows.select(
            *expiry.ALERT_VIEW_COLUMNS,
            F.col("org_id").alias("sales_org_id"), F.col("sku").alias("product_id"),
            F.col("discount").alias("discount_percentage"), F.lit(p.special_price).alias("special_price"),
            F.lit(p.max_order_quantity).cast("int").alias("max_order_quantity"),
            F.lit(p.start_time).alias("start_time"), F.lit(p.end_time).alias("end_time"),
            F.lit(p.is_lighting_deal).alias("is_lighting_deal"), F.lit(p.price_priority).alias("price_priority"),
            F.lit(p.reason).alias("reason"), F.col("amount_to_clear").alias("limit_quantity"))


# -- query entry points: (spark, source_dir) -> DataFrame ----------------

def run_for(spark: SparkSession, source_dir: str, as_of=None, **kw) -> ExpiryRun:
    return ExpiryRun(spark, source_dir, as_of, **kw)


def active_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active selling sites with their org, label and time zone."""
    return inventory.active_sites(SourceTables(spark, source_dir).sites)


def location_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-hand units per SKU and storage location from the move log."""
    return inventory.location_stock_levels(SourceTables(spark, source_dir).inventory_moves)


def latest_inbound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt date (UTC) of the most recent receiving move per SKU and warehouse."""
    ensure_utc(spark)
    return inventory.latest_inbound(SourceTables(spark, source_dir).inventory_moves)


def sku_catalog(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Chilled SKUs per site with labels, owner, prices, costs and units."""
    return run_for(spark, source_dir, as_of).catalog.select(*expiry.CATALOG_COLUMNS)


def shippable_lots(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Chilled lots that can still ship, with days left and local dates."""
    return run_for(spark, source_dir, as_of).lots


def daily_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Paid chilled units per SKU, org and day over the three days before T."""
    return run_for(spark, source_dir, as_of).sales


def availability_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Availability snapshots mapped to the sales day they govern."""
    return ExpiryRun(spark, source_dir).calendar


def daily_bookings(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Paid chilled units booked per SKU, org and order day from T-1 on."""
    return run_for(spark, source_dir, as_of).bookings


def in_stock_run_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Daily run rate per SKU and org on days not marked out of stock."""
    return run_for(spark, source_dir, as_of).run_rate


def lot_positions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every shippable lot with org, catalog rows, run rate and bookings."""
    return run_for(spark, source_dir, as_of).positions.select(*POSITION_COLUMNS)


def cumulative_exposure(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Running total of lot units net of bookings, earliest expiry first."""
    return run_for(spark, source_dir, as_of).exposure.select(*EXPOSURE_COLUMNS)


def days_of_inventory(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Days the stock behind each lot position lasts at the run rate."""
    run = run_for(spark, source_dir, as_of)
    return expiry.days_of_inventory(run.positions, run.policy).select(*DOI_COLUMNS)


def expiry_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Alert flag and units to clear per lot position."""
    return run_for(spark, source_dir, as_of).alerts.select(*ALERT_COLUMNS)


def expiry_markdown(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Markdown and promo price per alerted lot position."""
    return run_for(spark, source_dir, as_of).markdowns.select(*MARKDOWN_COLUMNS)


def expiry_review_table(spark: SparkSession, source_dir: str, as_of=None,
                        root: str | None = None) -> DataFrame:
    """Publish the review report and alert view; return the report rows."""
    run = run_for(spark, source_dir, as_of)
    run.publish(root)
    return spark.read.parquet(run.last_run.path("full_report"))


def expiry_upload_feed(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None,
                       start_time: str | None = None, end_time: str | None = None) -> DataFrame:
    """Write the headed lightning-deal upload CSV; return its rows."""
    return expiry_control_run(spark, source_dir, as_of, root, start_time, end_time)


def expiry_control_run(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None,
                       start_time: str | None = None, end_time: str | None = None) -> DataFrame:
    """The expiry-control job end to end; returns the upload rows."""
    base = Publishing()
    publishing = Publishing(start_time=start_time or base.start_time, end_time=end_time or base.end_time)
    run = run_for(spark, source_dir, as_of, publishing=publishing)
    return run.publish(root)


def expiry_exposure_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Units at risk by org and department with subtotals and a total."""
    return expiry.expiry_exposure_summary(run_for(spark, source_dir, as_of).alerts)


def expiry_policy_comparison(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Review rows, alerts and units to clear per org, as the rules are and with
    each of the policy's options switched on alone."""
    run, parts = run_for(spark, source_dir, as_of), []
    run.run_rate = materialize(run.run_rate)
    for setting in ("default", "sum_bookings", "match_site", "match_department"):
        options = {} if setting == "default" else {setting: True}
        other = ExpiryRun(spark, run.tables, run.clock, replace(run.policies, expiry=replace(run.policy, **options)))
        # The settings differ from the lot positions on.
        other.lots, other.catalog, other.current_lines, other.run_rate = run.lots, run.catalog, run.current_lines, run.run_rate
        alerted = F.col("alert") == "Y"
        parts.append(other.review.groupBy(F.lit(setting).alias("setting"), "org_id").agg(
            F.count(F.lit(1)).alias("positions"), F.count_if(alerted).alias("alerts"),
            F.sum(F.when(alerted, F.col("amount_to_clear")).otherwise(0)).alias("units_to_clear")))
    return reduce(DataFrame.unionByName, parts)
