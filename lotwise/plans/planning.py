"""Jobs that plan how dated stock is used: for bookings, and for markdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, ensure_utc
from lotwise.operators import demand, inventory, lots, promotions
from lotwise.operators.relational import current_lines
from lotwise.plans.clearance import ClearanceRun
from lotwise.plans.expiry import ExpiryRun
from lotwise.session import materialize
from lotwise.sources.tables import SourceTables


def booking_lot_allocation(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Units booked for delivery from yesterday on, assigned to dated lots, first
    expired first; units that no lot can serve have no lot."""
    ensure_utc(spark)
    t, clock = SourceTables(spark, source_dir), RunClock.of(as_of)
    due = (F.col("payment_mode") == "F") & (F.col("delivery_day") >= date_lit(clock.day(-1)))
    bookings = (current_lines(t.order_lines, due, ["org_id", "sku", "delivery_day", "quantity"])
                .groupBy("org_id", "sku", "delivery_day").agg(F.sum("quantity").alias("units")))
    stock = lots.open_lots(t.lot_placements, t.products, inventory.active_sites(t.sites),
                           inventory.location_stock_levels(t.inventory_moves), clock)
    return lots.allocate_bookings(materialize(bookings), materialize(stock))


def markdown_budget_plan(spark: SparkSession, source_dir: str, as_of=None, lift: float = 0.02,
                         budget: float | None = None) -> DataFrame:
    """Discount of each clearance lot with which the most units sell before their
    ship-by date within one markdown budget."""
    run = ClearanceRun(spark, source_dir, as_of)
    clock, facts = run.clock, ["org_id", "qty_to_clear", "days_to_ship", "base_price"]
    best = F.max(F.struct("base_price", *facts[:-1])).alias("best")
    rows = run.review.groupBy(*lots.LOT).agg(best).select(*lots.LOT, *[F.col(f"best.{c}").alias(c) for c in facts])
    recent = (F.col("payment_mode") == "F") & F.col("order_day").between(date_lit(clock.day(-28)), date_lit(clock.day(-1)))
    sales = current_lines(run.tables.order_lines, recent, ["sku", "org_id", "order_day", "quantity", "payment_mode"])
    rates = demand.sku_run_rate(sales, clock).select("sku", "org_id", "run_rate")
    rated = materialize(rows.join(rates, ["sku", "org_id"], "left").withColumn("run_rate", F.coalesce("run_rate", F.lit(0.0))))
    return lots.plan_markdowns(rated, lift, budget).select(
        *lots.LOT, *facts, "run_rate", "discount", "expected_units", "markdown_cost")


def promotion_feed_conflicts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Products that the clearance and expiry feeds give different prices at
    overlapping times in one org, to be settled before the upload."""
    clearance, expiry = ClearanceRun(spark, source_dir, as_of), ExpiryRun(spark, source_dir, as_of)
    return promotions.feed_conflicts(materialize(clearance.regional_schedule()), materialize(expiry.upload()))
