"""Matching of dated lots with bookings, and of discounts with a budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import utc_date_of_epoch
from lotwise.operators.relational import running_sum

LOT = ["warehouse_id", "sku", "expire_epoch"]


def open_lots(placements: DataFrame, products: DataFrame, sites: DataFrame, levels: DataFrame, clock: RunClock) -> DataFrame:
    """Lots in pick locations of active ``sites`` that can still ship, with
    their ``org_id``, last ``ship_day`` and units (at least 0).

    ``levels`` has the units of each location; a location shared by several
    lots counts fully for each.
    """
    ship_by = F.col("expire_epoch") - 86400 * F.col("outbound_limit")
    placed = (placements.filter(F.col("location_type").isin(3, 4)).select(*LOT, "location_no").distinct()
              .join(products.select("sku", "outbound_limit"), "sku").filter(ship_by > clock.now)
              .join(sites.select("warehouse_id", "org_id"), "warehouse_id"))
    return (placed.join(levels, ["sku", "warehouse_id", "location_no"], "left")
            .groupBy("org_id", *LOT, utc_date_of_epoch(ship_by).alias("ship_day"))
            .agg(F.greatest(F.coalesce(F.sum("on_hand"), F.lit(0)), F.lit(0)).alias("lot_units")))


def allocate_bookings(bookings: DataFrame, lots: DataFrame) -> DataFrame:
    """Units of each booking (``org_id``, ``sku``, ``delivery_day``, ``units``)
    that each lot serves; units that none can serve have a null lot.

    Lots and bookings are laid out as stretches of one line of units per SKU and
    org: lots by expiry, bookings by day.  A booking starts where the one before
    ended, or at the first lot that may still ship on its day if that comes
    later.  So it ends after its own units, counted from the furthest such start
    so far: a running maximum, without serving one day after another.  Where two
    stretches overlap, the lot serves the booking.  All windows are over totals
    per day or lot, not over order lines.
    """
    of_sku = ["org_id", "sku"]
    by_expiry = Window.partitionBy(*of_sku).orderBy("expire_epoch", "warehouse_id")
    lots = (lots.filter("lot_units > 0").withColumn("to", F.sum("lot_units").over(by_expiry.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("from", F.col("to") - F.col("lot_units")))
    # Units of lots that can no longer ship on a day, and of all lots.
    days = bookings.filter("units > 0")
    stock = (days.join(lots.select(*of_sku, "ship_day", "lot_units"), of_sku).groupBy(*of_sku, "delivery_day")
             .agg(F.sum("lot_units").alias("all"), F.sum(F.when(F.col("ship_day") < F.col("delivery_day"), F.col("lot_units")).otherwise(0)).alias("gone")))
    so_far = Window.partitionBy(*of_sku).orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.sum("units").over(so_far)
    placed = days.join(stock, [*of_sku, "delivery_day"], "left").withColumn("wanted", wanted)
    placed = placed.withColumn("to", F.least("all", F.col("wanted") + F.max(F.col("gone") - F.col("wanted") + F.col("units")).over(so_far)))
    before = F.coalesce(F.lag("to").over(Window.partitionBy(*of_sku).orderBy("delivery_day")), F.lit(0))
    placed = placed.withColumn("from", F.greatest(before, "gone"))

    # Each start of a lot or booking begins a piece that belongs to the last of both.
    lot = F.struct("warehouse_id", "expire_epoch", "to").alias("lot")
    booking = F.struct("delivery_day", "to").alias("booking")
    starts = (lots.select(*of_sku, "from", lot)
              .unionByName(placed.filter("from < to").select(*of_sku, "from", booking), allowMissingColumns=True))
    along = Window.partitionBy(*of_sku).orderBy("from")
    pieces = (starts.groupBy(*of_sku, "from").agg(F.max("lot").alias("lot"), F.max("booking").alias("booking"))
              .select(*of_sku, "from", F.lead("from").over(along).alias("next"),
                      F.last("lot", ignorenulls=True).over(along).alias("lot"), F.last("booking", ignorenulls=True).over(along).alias("booking")))
    # ``least`` leaves out nulls, so the last piece ends with its lot or booking.
    served = (pieces.filter("lot IS NOT NULL AND booking IS NOT NULL")
              .select(*of_sku, "booking.delivery_day", "lot.warehouse_id", "lot.expire_epoch",
                      (F.least("next", "lot.to", "booking.to") - F.col("from")).alias("units")).filter("units > 0")
              .groupBy(*of_sku, "delivery_day", "warehouse_id", "expire_epoch").agg(F.sum("units").alias("units")))
    short = F.col("units") - F.greatest(F.coalesce(F.col("to") - F.col("from"), F.lit(0)), F.lit(0))
    unserved = placed.select(*of_sku, "delivery_day", F.lit(None).cast("int").alias("warehouse_id"),
                             F.lit(None).cast("long").alias("expire_epoch"), short.alias("units")).filter("units > 0")
    return served.unionByName(unserved)


def plan_markdowns(lots: DataFrame, lift: float = 0.02, budget: float | None = None, step: int = 5, most: int = 75) -> DataFrame:
    """The discount of each lot that sells the most units within one ``budget``.

    A discount of x percent multiplies the run rate by ``1 + lift * x`` and costs
    x percent of the base price of all units sold.  Each further ``step`` sells
    fewer units for its cost than the one before.  So the best plan takes the
    steps of all lots by units gained per cost until the budget is spent; it
    misses at most the units of the first step that no longer fits.

    Steps are added up in classes of nearly equal gain, each dealt over several
    tasks, so no task sees all lots.  Without ``budget``, a quarter of the cost of
    ``most`` percent for every lot is spent.
    """
    def sold(x: Column) -> Column:
        return F.least(F.col("qty_to_clear"), F.col("run_rate") * F.greatest("days_to_ship", F.lit(0)) * (1 + lift * x))

    def cost(x: Column) -> Column:
        return F.col("base_price") * sold(x) * x / 100

    if budget is None:
        budget = (lots.agg(F.sum(cost(F.lit(most)))).first()[0] or 0.0) / 4
    x = F.explode(F.sequence(F.lit(step), F.lit(most), F.lit(step))).alias("x")
    steps = lots.select("*", x).select(*LOT, "x", (sold(F.col("x")) - sold(F.col("x") - step)).alias("gain"),
                                       (cost(F.col("x")) - cost(F.col("x") - step)).alias("cost")).filter("gain > 0")
    # Positions rise as gain per cost falls; free steps come first.
    worth = F.when(F.col("cost") > 0, F.ln(F.col("cost") / F.col("gain"))).otherwise(-1e6)
    part = F.floor(worth * 200) * 64 + F.pmod(F.xxhash64(*LOT), F.lit(64))
    steps = steps.withColumns({"worth": worth, "part": part, "all": F.lit(1)})
    spent = running_sum(steps, ["all"], "part", ["worth", *LOT, "x"], "cost", "spent")
    chosen = spent.filter(F.col("spent") <= F.lit(budget)).groupBy(*LOT).agg(F.max("x").cast("double").alias("discount"))
    discount = F.coalesce("discount", F.lit(0.0))
    return lots.join(chosen, LOT, "left").withColumn("discount", discount).withColumns(
        {"expected_units": sold(F.col("discount")), "markdown_cost": cost(F.col("discount"))})
