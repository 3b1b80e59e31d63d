"""Stock-side operators: sites, the move log, dated lots and stock snapshots.

Lot quantities come from the warehouse move log.  The log is summed per
storage location first (a map-side combined aggregate), and only those
location totals are joined to the lot placements, so the large log is never
joined row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.config import ClearancePolicy, ExpiryPolicy, RunClock
from lotwise.functions import (
    concat_strict, date_lit, id_label, local_date_of_epoch, utc_date_of_epoch,
    whole_days_until,
)


def active_sites(sites: DataFrame) -> DataFrame:
    """Active selling sites (status 'A', is_active 1, with an org).

    A warehouse number equals the id of the site that owns it, so this is
    also the warehouse -> site -> org mapping.  Sites are a small dimension;
    the planner broadcasts it by its measured size where it is joined.
    """
    return (sites
            .filter((F.col("status") == "A") & (F.col("is_active") == 1) & F.col("org_id").isNotNull())
            .select(F.col("site_id").alias("warehouse_id"), "site_id", "org_id",
                    id_label("site_id", "title").alias("site_label"),
                    "time_zone", "org_time_zone"))


def location_stock_levels(moves: DataFrame) -> DataFrame:
    """On-hand units per (sku, warehouse, location) from the move log.

    Every move counts; moves without a location are left out.
    """
    return (moves.filter(F.col("location_no").isNotNull())
            .groupBy("sku", "warehouse_id", "location_no")
            .agg(F.sum(F.col("quantity") + F.col("allocated_qty")).alias("on_hand"),
                 F.count(F.lit(1)).alias("moves")))


def latest_inbound(moves: DataFrame) -> DataFrame:
    """Receipt date of the highest-id RECEIVE move per (sku, warehouse)."""
    latest = (moves.filter(F.col("move_type") == "RECEIVE")
              .groupBy("sku", "warehouse_id")
              .agg(F.max_by("inbound_id", "move_id").alias("inbound_id"),
                   F.max_by("moved_epoch", "move_id").alias("moved_epoch"), F.max("move_id").alias("move_id")))
    return latest.select("sku", "warehouse_id", "move_id", "inbound_id",
                         utc_date_of_epoch("moved_epoch").alias("receipt_date"))


def _lot_quantities(placements: DataFrame, levels: DataFrame) -> DataFrame:
    """Sum location on-hand units per lot (sku, warehouse, expiry).

    Placements without any move at their location drop out.  A location
    shared by several lots counts fully for each of them.
    """
    matched = placements.join(levels.select("sku", "warehouse_id", "location_no", "on_hand"),
                              ["sku", "warehouse_id", "location_no"])
    return (matched.groupBy("warehouse_id", "sku", "expire_epoch")
            .agg(F.sum("on_hand").alias("quantity")))


def clearance_pool(lot_placements: DataFrame, products: DataFrame, sites: DataFrame,
                   moves: DataFrame, clock: RunClock,
                   policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Lots inside their clearance window at ``clock``.

    A lot is pooled when ``expiry - reminder_limit days <= now < ship_by``
    with ``ship_by = expiry - outbound_limit days``, it sits in a pick
    location (type 3 or 4) of an active warehouse, and its product has a
    checked shelf life, a storage class in the policy and a category id
    above the policy minimum.
    """
    now = clock.now
    prod = (products
            .filter((F.col("check_shelf_life") == 1)
                    & F.col("storage_class").isin(*policy.storage_classes)
                    & (F.col("category_id") > policy.min_category_id))
            .select("sku", "title", "title_en", "storage_class", "shelf_life",
                    "reminder_limit", "outbound_limit"))
    wh = (sites.filter(F.col("is_active") == 1)
          .select(F.col("site_id").alias("warehouse_id"), "time_zone"))
    ship_by = F.col("expire_epoch") - F.lit(86400) * F.col("outbound_limit")
    remind = F.col("expire_epoch") - F.lit(86400) * F.col("reminder_limit")
    placed = (lot_placements
              .filter(F.col("expire_epoch").isNotNull() & (F.col("expire_epoch") != 0)
                      & F.col("location_type").isin(3, 4))
              .distinct()
              .join(wh, "warehouse_id")
              .join(prod.select("sku", "reminder_limit", "outbound_limit"), "sku")
              .filter((remind <= F.lit(now)) & (F.lit(now) < ship_by))
              .select("sku", "warehouse_id", "location_no", "expire_epoch"))
    lots = _lot_quantities(placed, location_stock_levels(moves))
    out = (lots.join(prod, "sku").join(wh, "warehouse_id")
           .withColumn("_ship_by", F.col("expire_epoch") - F.lit(86400) * F.col("outbound_limit")))
    return out.select(
        "warehouse_id", "sku", "expire_epoch", "quantity",
        concat_strict(F.col("title"), "<br>", F.col("title_en")).alias("display_name"),
        "storage_class", "shelf_life", "reminder_limit", "outbound_limit",
        local_date_of_epoch("expire_epoch", "time_zone").alias("expiration_date"),
        F.datediff(utc_date_of_epoch("_ship_by"), date_lit(clock.today)).alias("days_to_ship"),
    )


def shippable_lots(lot_placements: DataFrame, products: DataFrame, sites: DataFrame,
                   moves: DataFrame, clock: RunClock,
                   policy: ExpiryPolicy = ExpiryPolicy()) -> DataFrame:
    """Chilled lots that can still ship, with days left and local dates.

    Expiry and ship-by must lie after now; the product must be in the
    chilled storage class and category range with a checked shelf life; the
    latest receipt of the SKU at the warehouse must be older than the
    receipt lag.  ``days_left`` counts whole 24-hour periods to ship-by.
    """
    now = clock.now
    lo, hi = policy.category_range
    prod = (products
            .filter((F.col("check_shelf_life") == 1)
                    & (F.col("storage_class") == policy.storage_class)
                    & F.col("category_id").between(lo, hi))
            .select("sku", "shelf_life", "outbound_limit", "receiving_limit"))
    wh = sites.select(F.col("site_id").alias("warehouse_id"), "time_zone")
    receipts = (latest_inbound(moves)
                .filter(F.col("receipt_date") < date_lit(clock.day(-policy.receipt_lag_days)))
                .select("sku", "warehouse_id", "receipt_date"))
    ship_by = F.col("expire_epoch") - F.lit(86400) * F.col("outbound_limit")
    placed = (lot_placements
              .filter((F.col("expire_epoch") > F.lit(now)) & F.col("location_type").isin(3, 4))
              .distinct()
              .join(wh.select("warehouse_id"), "warehouse_id")
              .join(prod.select("sku", "outbound_limit"), "sku")
              .filter(ship_by > F.lit(now))
              .join(receipts.select("sku", "warehouse_id"), ["sku", "warehouse_id"], "left_semi")
              .select("sku", "warehouse_id", "location_no", "expire_epoch"))
    lots = _lot_quantities(placed, location_stock_levels(moves))
    out = (lots.join(prod, "sku").join(wh, "warehouse_id")
           .join(receipts, ["sku", "warehouse_id"])
           .withColumn("_ship_by", ship_by))
    return out.select(
        "sku", "warehouse_id", "expire_epoch", "quantity",
        whole_days_until("_ship_by", now).alias("days_left"),
        local_date_of_epoch("expire_epoch", "time_zone").alias("expiration_date"),
        local_date_of_epoch(F.col("_ship_by") - F.lit(86400), "time_zone").alias("outbound_limit_date"),
        "shelf_life", "outbound_limit", "receiving_limit", "receipt_date",
    )


def latest_site_stock(snapshots: DataFrame, as_of_day: dt.date,
                      sites: DataFrame | None = None) -> DataFrame:
    """Each site's snapshot rows of its latest day on or before ``as_of_day``.

    Repeated rows of a (sku, site, day) are copies and count once.  The
    per-site latest day is a tiny aggregate (one row per site) that
    adaptive execution broadcasts back once its size is known.  ``sites``
    restricts the result to those site ids.
    """
    snaps = snapshots.filter(F.col("day") <= date_lit(as_of_day))
    if sites is not None:
        snaps = snaps.join(sites.select("site_id").distinct(), "site_id", "left_semi")
    last = snaps.groupBy("site_id").agg(F.max("day").alias("day"))
    return snaps.join(last, ["site_id", "day"]).dropDuplicates(["sku", "site_id", "day"])


def stock_with_cost(snapshots: DataFrame, pool_skus: DataFrame, clock: RunClock) -> DataFrame:
    """Sellable units per pooled (sku, site) with the cost of the table's
    latest day.

    ``sellable`` is the available quantity of each site's own latest day;
    ``avg_cost`` is read on the single latest day of the whole table, so a
    site that missed that day gets no cost.
    """
    snaps = snapshots.filter(F.col("day") <= date_lit(clock.today))
    # Latest site days are taken over all of a site's rows, not only the
    # pooled SKUs (one row per site); the table's latest day is the greatest
    # of them, read as a scalar subquery over that small aggregate.
    last = snaps.groupBy("site_id").agg(F.max("day").alias("day"))
    latest_day = last.agg(F.max("day")).scalar()
    # The wanted days are one or two rows per site.  Joining on them by value
    # lets the scan skip the other days of a table partitioned by day.
    wanted = (last.withColumn("_own", F.lit(True))
              .unionByName(last.select("site_id", latest_day.alias("day"), F.lit(False).alias("_own")))
              .groupBy("site_id", "day").agg(F.max("_own").alias("_own")))
    # Rows equal in (day, site_id, sku) are copies, so any of them gives the value.
    pooled = snaps.join(wanted, ["site_id", "day"]).join(pool_skus, "sku", "left_semi")
    out = pooled.groupBy("sku", "site_id").agg(
        F.max("_own").alias("_seen"),
        F.max(F.when(F.col("_own"), F.col("available_qty"))).alias("sellable"),
        F.max(F.when(F.col("day") == latest_day, F.col("avg_cost"))).alias("avg_cost"))
    return out.filter("_seen").select("sku", "site_id", "sellable", "avg_cost")


def lot_expiry_calendar(lot_placements: DataFrame, sites: DataFrame, moves: DataFrame,
                        clock: RunClock, horizon_days: int = 14) -> DataFrame:
    """Lots and units expiring per warehouse and local day, T to T+13."""
    wh = sites.select(F.col("site_id").alias("warehouse_id"), "time_zone")
    levels = location_stock_levels(moves).select("sku", "warehouse_id", "location_no", "on_hand")
    placed = (lot_placements
              .filter((F.col("expire_epoch") > F.lit(clock.now)) & F.col("location_type").isin(3, 4))
              .distinct()
              .join(wh, "warehouse_id")
              .withColumn("expiry_day", local_date_of_epoch("expire_epoch", "time_zone"))
              .filter(F.col("expiry_day").between(date_lit(clock.today),
                                                  date_lit(clock.day(horizon_days - 1)))))
    units = placed.join(levels, ["sku", "warehouse_id", "location_no"], "left")
    return (units.groupBy("warehouse_id", "expiry_day")
            .agg(F.count_distinct("sku", "expire_epoch").alias("lots"),
                 F.coalesce(F.sum("on_hand"), F.lit(0)).cast("long").alias("units")))


def stock_daily_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day change of available units per (sku, site).

    Windows are partitioned by (sku, site); each holds one row per snapshot
    day, so partitions stay small however skewed the SKUs are.
    """
    snaps = snapshots.dropDuplicates(["sku", "site_id", "day"]).select("sku", "site_id", "day", "available_qty")
    w = Window.partitionBy("sku", "site_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_qty = F.lag("available_qty").over(w)
    return snaps.select("sku", "site_id", "day", "available_qty",
                        prev_day.alias("previous_day"),
                        (F.col("available_qty") - prev_qty).alias("change"),
                        F.datediff(F.col("day"), prev_day).alias("gap_days"))
