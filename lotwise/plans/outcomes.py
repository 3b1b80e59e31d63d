"""Jobs that measure what past decisions led to, to tune the next ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import ensure_utc
from lotwise.operators import demand, inventory, outcomes, pricing
from lotwise.operators.relational import current_lines
from lotwise.session import materialize
from lotwise.sources.tables import SourceTables

CUTOFFS = (dt.date(2022, 7, 6), dt.date(2022, 7, 13), dt.date(2022, 7, 20))


def _paid(tables: SourceTables, *columns: str) -> DataFrame:
    return current_lines(tables.order_lines, F.col("payment_mode") == "F", ["sku", "org_id", "order_day", "quantity", *columns])


def realised_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin earned per SKU and org at the promotion and cost in force when
    each line was ordered, to show what markdowns cost."""
    ensure_utc(spark)
    t = SourceTables(spark, source_dir)
    costs = outcomes.daily_costs(t.stock_snapshots, inventory.active_sites(t.sites))
    return outcomes.realised_margin(materialize(_paid(t, "placed_at")), pricing.current_prices(t.prices), t.promotions, t.prices, costs)


def missed_markdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """When stock thrown away as expired was last marked down, to find waste
    that the clearance job missed."""
    ensure_utc(spark)
    t = SourceTables(spark, source_dir)
    return outcomes.missed_markdowns(t.disposal_moves, t.published_markdowns)


def lost_sales_estimate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Units each SKU failed to sell in each org while it was shown unavailable."""
    ensure_utc(spark)
    t = SourceTables(spark, source_dir)
    return outcomes.lost_sales(demand.availability_calendar(t.availability_log, t.sites), _paid(t), RunClock.of(as_of))


def run_rate_backtest(spark: SparkSession, source_dir: str, cutoffs=CUTOFFS) -> DataFrame:
    """Which run rate predicted the sales of past weeks best, for slow and other sellers."""
    ensure_utc(spark)
    return outcomes.run_rate_backtest(_paid(SourceTables(spark, source_dir)), cutoffs)


def price_response(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2022, 6, 29),
                   last: dt.date = dt.date(2022, 7, 26)) -> DataFrame:
    """How strongly each SKU's sales respond to its discount, leaning on its
    department where the SKU alone shows little."""
    ensure_utc(spark)
    t = SourceTables(spark, source_dir)
    return outcomes.price_response(_paid(t), t.promotions, t.prices, t.products, first, last)
