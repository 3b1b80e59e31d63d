"""The clearance job: lots inside their clearance window get a markdown,
are checked against exemptions, restrictions and price floors, and are
published as a review table and as time-slotted promotion feeds per region.

``ClearanceRun`` builds the whole plan lazily for one run instant; every
step is a property, so each query below is the same plan cut at a
different point.  Each source table is read once per run: the order-line
feed feeds both the sales windows and the bookings through one current-lines
frame.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import Policies, RunClock
from lotwise.functions import date_lit, ensure_utc
from lotwise.operators import clearance as ops
from lotwise.operators import demand, inventory, pricing, promotions
from lotwise.operators.relational import current_lines
from lotwise.session import materialize, work_root
from lotwise.sources.publish import RunPublisher, read_published
from lotwise.sources.tables import SourceTables

JOB = "clearance"

ORDER_COLUMNS = ["line_id", "updated_at", "sku", "org_id", "order_day", "delivery_day", "quantity",
                 "payment_mode"]


class ClearanceRun:
    """The clearance plan for one run instant over one set of source tables."""

    def __init__(self, spark: SparkSession, source_dir: str | SourceTables, as_of=None,
                 policies: Policies = Policies()):
        ensure_utc(spark)
        self.spark = spark
        self.tables = source_dir if isinstance(source_dir, SourceTables) else SourceTables(spark, source_dir)
        self.clock = RunClock.of(as_of)
        self.policies = policies

    # -- inputs ---------------------------------------------------------
    @cached_property
    def sites(self) -> DataFrame:
        return inventory.active_sites(self.tables.sites)

    @cached_property
    def pool(self) -> DataFrame:
        t = self.tables
        return materialize(inventory.clearance_pool(t.lot_placements, t.products, t.sites,
                                                    t.inventory_moves, self.clock, self.policies.clearance))

    @cached_property
    def pool_skus(self) -> DataFrame:
        return self.pool.select("sku").distinct()

    @cached_property
    def current_lines(self) -> DataFrame:
        """Current paid lines that matter to the run: ordered T-4..T-1 or due
        from T-1 on."""
        c = self.clock
        keep = (F.col("payment_mode") == "F") & (
            F.col("order_day").between(date_lit(c.day(-4)), date_lit(c.day(-1)))
            | (F.col("delivery_day") >= date_lit(c.day(-1))))
        return materialize(current_lines(self.tables.order_lines, keep, ORDER_COLUMNS))

    @cached_property
    def price_demand(self) -> DataFrame:
        t, p = self.tables, self.policies.clearance
        return demand.weekly_price_demand(t.forecasts, t.products, t.sites, t.prices, self.pool_skus,
                                          self.clock, p.cuisines, p.excluded_departments, p.match_site)

    @cached_property
    def velocity(self) -> DataFrame:
        return demand.sales_velocity(self.current_lines, self.pool_skus, self.clock)

    @cached_property
    def stock(self) -> DataFrame:
        return inventory.stock_with_cost(self.tables.stock_snapshots, self.pool_skus, self.clock)

    @cached_property
    def recent(self) -> DataFrame:
        return pricing.recent_discount(self.tables.promotions, self.tables.prices, self.pool_skus, self.clock)

    @cached_property
    def bookings(self) -> DataFrame:
        return demand.open_bookings(self.current_lines, self.pool_skus, self.clock)

    # -- decision -------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        return ops.clearance_candidates(self.pool, self.sites, self.price_demand, self.stock,
                                        self.velocity, self.recent, self.bookings)

    @cached_property
    def decisions(self) -> DataFrame:
        return ops.clearance_decisions(self.candidates, self.clock, self.policies.clearance)

    @cached_property
    def exemptions(self) -> DataFrame:
        return pricing.sku_exemptions(self.tables.price_rules, self.clock)

    @cached_property
    def restrictions(self) -> DataFrame:
        return pricing.restrict_rules(self.tables.price_rules)

    @cached_property
    def floors(self) -> DataFrame:
        return pricing.floor_prices(self.tables.price_rules)

    @cached_property
    def priced(self) -> DataFrame:
        """Every priced decision with its floor check (before exemptions)."""
        return ops.with_price_floors(self.decisions, self.floors)

    @cached_property
    def review(self) -> DataFrame:
        return ops.clearance_review(self.decisions, self.floors, self.exemptions, self.restrictions,
                                    self.policies.clearance)

    # -- publishing -----------------------------------------------------
    def schedule(self, review: DataFrame | None = None) -> DataFrame:
        return promotions.promotion_schedule(self.review if review is None else review, self.clock,
                                             self.policies.slots, self.policies.clearance)

    def flash(self, review: DataFrame | None = None) -> DataFrame:
        return promotions.flash_deal_feed(self.review if review is None else review, self.clock,
                                          self.policies.clearance)

    @cached_property
    def routes(self) -> DataFrame:
        return promotions.routes_frame(self.spark, self.policies.routes)

    def regional_schedule(self, review: DataFrame | None = None) -> DataFrame:
        sched = self.schedule(review).drop("slot")
        return promotions.route_regions(sched, self.routes)

    def regional_flash(self, review: DataFrame | None = None) -> DataFrame:
        return promotions.route_regions(self.flash(review), self.routes)

    def publish(self, root: str | None = None, feeds: bool = True) -> DataFrame:
        """Write the run's outputs and commit them; return the routed
        special-price rows.

        The recommendations are written first and read back; the review
        table derives from them and the feeds from the written review table,
        so the plan above each output runs once and every output agrees with
        the published rows.
        """
        root = root or work_root(self.spark)
        pub = RunPublisher(self.spark, root, JOB, self.clock)
        priced = self.spark.read.parquet(pub.write_parquet(self.priced, "recommendations"))
        review_path = pub.write_parquet(ops.review_from_priced(priced, self.exemptions, self.restrictions,
                                                               self.policies.clearance), "review_table")
        review = self.spark.read.parquet(review_path)
        sched = self.regional_schedule(review)
        if feeds:
            pub.write_csv(sched, "special_price_feed", partition_by=["region"])
            flash = self.regional_flash(review).select("region", *promotions.FLASH_COLUMNS[1:])
            pub.write_csv(flash, "flash_feed", partition_by=["region"])
        pub.commit()
        self.last_run = pub
        return sched


# -- query entry points: (spark, source_dir) -> DataFrame ----------------

def run_for(spark: SparkSession, source_dir: str, as_of=None) -> ClearanceRun:
    return ClearanceRun(spark, source_dir, as_of)


def clearance_pool(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Lots inside their clearance window: past the reminder date, before ship-by."""
    return run_for(spark, source_dir, as_of).pool


def weekly_price_demand(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Base price, cost and two weeks of local sales per pooled SKU and org."""
    return run_for(spark, source_dir, as_of).price_demand


def sales_velocity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Two- and four-day paid units and selling days per pooled SKU and org."""
    return run_for(spark, source_dir, as_of).velocity


def stock_with_cost(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sellable units per pooled SKU and site with the latest recorded cost."""
    return run_for(spark, source_dir, as_of).stock


def recent_discount(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Discount of the most recent promotion per pooled SKU and org."""
    return run_for(spark, source_dir, as_of).recent


def open_bookings(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Paid units due for delivery from yesterday on per pooled SKU and org."""
    return run_for(spark, source_dir, as_of).bookings


def clearance_candidates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pooled lots with site, org, price, stock, sales, discount and bookings."""
    return run_for(spark, source_dir, as_of).candidates


def _decided(spark, source_dir, as_of):
    run = run_for(spark, source_dir, as_of)
    out = ops.with_initial_markdown(run.candidates)
    out = ops.with_sell_through(out, run.policies.clearance)
    return run, ops.with_markdown_ladder(out, run.policies.clearance)


def initial_markdown(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """First markdown of candidates without a recent promotion."""
    run = run_for(spark, source_dir, as_of)
    out = ops.with_initial_markdown(run.candidates).filter(F.col("discount_pct").isNull())
    return out.select("warehouse_id", "org_id", "sku", "expire_epoch", "gm", "days_to_ship",
                      "initial_discount")


def sell_through(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Expected sell-through by ship-by of promoted candidate lots."""
    run = run_for(spark, source_dir, as_of)
    out = ops.with_sell_through(run.candidates, run.policies.clearance).filter(F.col("discount_pct").isNotNull())
    return out.select("warehouse_id", "org_id", "sku", "expire_epoch", "window", "sell_through",
                      "reported_sell_through")


def markdown_ladder(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Recent discount raised by zero to four steps by sell-through."""
    _, out = _decided(spark, source_dir, as_of)
    return out.filter(F.col("discount_pct").isNotNull()).select(
        "warehouse_id", "org_id", "sku", "expire_epoch", "step", "raw_discount")


def clearance_discount(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Final clearance discount per candidate: filter, cap, round to 5."""
    run, out = _decided(spark, source_dir, as_of)
    out = ops.with_clearance_discount(out, run.policies.clearance)
    return out.select("warehouse_id", "site_id", "org_id", "sku", "expire_epoch", "qty_to_clear",
                      "base_price", "cost", "gm", "discount")


def promo_pricing(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Promo price, penny-lower price and its margin per clearance discount."""
    return run_for(spark, source_dir, as_of).decisions.select(
        "warehouse_id", "org_id", "sku", "expire_epoch", "discount", "promo_price", "penny_price",
        "new_margin", "run_date")


def price_floors(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Promo price against the SKU's floor, flagging manual price changes."""
    return run_for(spark, source_dir, as_of).priced.select(
        "warehouse_id", "org_id", "sku", "expire_epoch", "promo_price", "floor_price", "class",
        "price_priority")


def clearance_review_table(spark: SparkSession, source_dir: str, as_of=None,
                           root: str | None = None) -> DataFrame:
    """Publish the recommendation snapshot and review table; return the review rows."""
    run = run_for(spark, source_dir, as_of)
    run.publish(root, feeds=False)
    return spark.read.parquet(run.last_run.path("review_table"))


def promotion_schedule(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Time-slotted special-price rows per recommendation."""
    return run_for(spark, source_dir, as_of).schedule()


def flash_deal_feed(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """One flash-sale row per recommendation."""
    return run_for(spark, source_dir, as_of).flash()


def regional_promotion_feeds(spark: SparkSession, source_dir: str, as_of=None,
                             root: str | None = None) -> DataFrame:
    """Route the schedule and flash feed to regions and write both per region."""
    return run_for(spark, source_dir, as_of).publish(root, feeds=True)


def read_regional_feed(spark: SparkSession, root: str, name: str, as_of=None) -> DataFrame | None:
    """The published ``special_price_feed`` or ``flash_feed`` of all regions; no
    rows if the run had none, None if there was no run."""
    return read_published(spark, root, JOB, name, as_of, fmt="csv", schema=promotions.FEED_SCHEMAS[name])


def clearance_run(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """The clearance job end to end; returns the routed special-price rows."""
    return run_for(spark, source_dir, as_of).publish(root, feeds=True)


def clearance_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per org: candidates, recommendations, mean discount, units to clear."""
    run = run_for(spark, source_dir, as_of)
    run.candidates = materialize(run.candidates)
    return ops.clearance_summary(run.candidates, run.review)


def clearance_policy_comparison(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Recommendations, mean discount and units to clear per org, as the rules
    are and with each of the policy's options switched on alone."""
    run = run_for(spark, source_dir, as_of)
    candidates, parts = materialize(run.candidates), []
    for setting in ("default", "match_site", "stalled_as_zero", "ease_fast_sellers", "match_department"):
        options = {} if setting == "default" else {setting: True}
        policies = replace(run.policies, clearance=replace(run.policies.clearance, **options))
        other = ClearanceRun(spark, run.tables, run.clock, policies)
        # The runs share what the option leaves as it is.
        other.pool, other.current_lines = run.pool, run.current_lines
        if setting != "match_site":
            other.candidates = candidates
        parts.append(other.review.groupBy(F.lit(setting).alias("setting"), "org_id").agg(
            F.count(F.lit(1)).alias("recommendations"), F.avg("discount").alias("mean_discount"),
            F.sum("qty_to_clear").alias("units_to_clear")))
    return reduce(DataFrame.unionByName, parts)


def sku_exemptions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """SKUs exempt from markdowns on the run date."""
    return pricing.sku_exemptions(SourceTables(spark, source_dir).price_rules, RunClock.of(as_of))


def category_restrictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price records whose category and price code may not be promoted."""
    t = SourceTables(spark, source_dir)
    return pricing.category_restrictions(t.price_rules, t.prices, t.products)


def gross_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin in whole percent for every price record."""
    return pricing.gross_margin(SourceTables(spark, source_dir).prices)


def price_ending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices ending in .09 drop by ten cents."""
    return pricing.price_ending(SourceTables(spark, source_dir).prices)


def current_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current price record per SKU and org with the pair's record count."""
    return pricing.current_prices(SourceTables(spark, source_dir).prices)
