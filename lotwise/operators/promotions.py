"""Promotion publishing and promotion history.

The special-price schedule is a policy table of slots.  Slot selection for
a run is resolved on the driver from the (small, fixed) policy and the run's
weekday, then applied to the rows as a filtered ``explode`` of a literal
array: no join and no shuffle, and the expansion per row is bounded by the
number of slots.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.config import ClearancePolicy, DEFAULT_ROUTES, DEFAULT_SLOTS, RunClock
from lotwise.functions import date_lit, round_half_even, utc_date_of_epoch
from lotwise.functions.time import clock_text

SCHEDULE_COLUMNS = [
    "sales_org_id", "product_id", "discount_percentage", "special_price", "max_order_quantity",
    "start_time", "end_time", "is_lighting_deal", "price_priority", "reason", "limit_quantity",
    "storage_type",
]

FLASH_COLUMNS = ["sales_org_id", "product_id", "date", "quantity", "quantity_upper_limit", "view_pos"]

#: Types of the regional feeds, under which their files are read back.
FEED_SCHEMAS = {
    "special_price_feed": "sales_org_id int, product_id long, discount_percentage double, special_price double, "
                          "max_order_quantity int, start_time string, end_time string, is_lighting_deal string, "
                          "price_priority string, reason string, limit_quantity long, storage_type string, region string",
    "flash_feed": "product_id long, date string, quantity int, quantity_upper_limit long, view_pos int, region string",
}


def _slot_array(slots, clock: RunClock):
    """Literal array of the slots that run on T, each with the orgs it
    applies to (``orgs``) or, for a default slot, the orgs it skips."""
    explicit = defaultdict(set)
    for s in slots:
        if s.org_id is not None:
            explicit[s.slot].add(s.org_id)
    elems = []
    for s in slots:
        if clock.weekday not in s.weekdays:
            continue
        start = clock_text(clock.today, s.start_clock)
        end = clock_text(clock.day(s.end_day_offset), s.end_clock)
        is_default = s.org_id is None
        elems.append(F.struct(
            F.lit(s.slot).alias("slot"),
            F.lit(s.org_id).cast("int").alias("org_id"),
            F.lit(is_default).alias("is_default"),
            F.array(*[F.lit(o) for o in sorted(explicit[s.slot])]).cast("array<int>").alias("skip"),
            F.lit(start).alias("start_time"), F.lit(end).alias("end_time"),
            F.lit(s.is_flash).alias("is_flash"), F.lit(float(s.share)).alias("share"),
            F.lit(int(s.extra_units)).cast("long").alias("extra")))
    return elems


def promotion_schedule(review: DataFrame, clock: RunClock, slots=DEFAULT_SLOTS,
                       policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """Expand each recommendation into its time-slotted special-price rows.

    A slot with an org applies to that org; a default slot (no org) applies
    to orgs that have no row of their own for that slot name, on any day.
    Off-days remove only the slot they belong to.
    """
    elems = _slot_array(slots, clock)
    if not elems:
        arr = F.array().cast(
            "array<struct<slot:string,org_id:int,is_default:boolean,skip:array<int>,start_time:string,"
            "end_time:string,is_flash:string,share:double,extra:bigint>>")
    else:
        arr = F.array(*elems)
    org = F.col("org_id")
    applies = F.filter(arr, lambda s: (s["org_id"] == org)
                       | (s["is_default"] & ~F.array_contains(s["skip"], org)))
    rows = review.withColumn("_s", F.explode(applies))
    q = F.col("qty_to_clear")
    limit = (round_half_even(F.col("_s.share") * q).cast("long") + F.col("_s.extra"))
    return rows.select(
        F.col("org_id").alias("sales_org_id"), F.col("sku").alias("product_id"),
        F.col("discount").alias("discount_percentage"), F.col("floor_price").alias("special_price"),
        F.lit(policy.max_order_quantity).cast("int").alias("max_order_quantity"),
        F.col("_s.start_time").alias("start_time"), F.col("_s.end_time").alias("end_time"),
        F.col("_s.is_flash").alias("is_lighting_deal"), "price_priority",
        F.lit(policy.reason).alias("reason"), limit.alias("limit_quantity"), "storage_type",
        F.col("_s.slot").alias("slot"))


def flash_deal_feed(review: DataFrame, clock: RunClock,
                    policy: ClearancePolicy = ClearancePolicy()) -> DataFrame:
    """One flash-sale row per recommendation, whatever the weekday."""
    upper = round_half_even(F.lit(0.3) * F.col("qty_to_clear")).cast("long") + F.lit(1)
    return review.select(
        F.col("org_id").alias("sales_org_id"), F.col("sku").alias("product_id"),
        F.lit(clock.run_date).alias("date"),
        F.lit(policy.flash_quantity).cast("int").alias("quantity"),
        upper.alias("quantity_upper_limit"),
        F.lit(policy.flash_view_pos).cast("int").alias("view_pos"))


def routes_frame(spark: SparkSession, routes=DEFAULT_ROUTES) -> DataFrame:
    schema = T.StructType([T.StructField("source_org_id", T.IntegerType()),
                           T.StructField("output_org_id", T.IntegerType()),
                           T.StructField("region", T.StringType())])
    return spark.createDataFrame([tuple(r) for r in routes], schema)


def route_regions(df: DataFrame, routes: DataFrame, org_col: str = "sales_org_id") -> DataFrame:
    """Send rows to their sales regions.  A source org may feed several
    regions (each under its output org); orgs without a route drop.  The
    routing table is a small policy table and is broadcast."""
    r = F.broadcast(routes)
    out = df.join(r, df[org_col] == r["source_org_id"])
    cols = [F.col("region")] + [F.col("output_org_id").alias(org_col) if c == org_col else F.col(c)
                                for c in df.columns]
    return out.select(*cols)


def feed_conflicts(clearance: DataFrame, expiry: DataFrame) -> DataFrame:
    """Products with different prices at overlapping times in one org, within or
    between two feeds.

    Offers of a product are compared with each other.  There are few: one per
    time slot and discount step, as equal rows of a feed count once.
    """
    facts = ["discount_percentage", "special_price", "start_time", "end_time"]
    offers = reduce(DataFrame.unionByName, [
        feed.select("sales_org_id", "product_id", *facts).distinct().select(
            "sales_org_id", "product_id", F.struct(F.lit(name).alias("feed"), *facts).alias("offer"))
        for name, feed in (("clearance", clearance), ("expiry", expiry))])
    a, b = F.col("a"), F.col("b")
    pairs = (offers.withColumnRenamed("offer", "a").join(offers.withColumnRenamed("offer", "b"), ["sales_org_id", "product_id"])
             .filter((a < b) & (a["start_time"] < b["end_time"]) & (b["start_time"] < a["end_time"])
                     & ~(a["discount_percentage"].eqNullSafe(b["discount_percentage"]) & a["special_price"].eqNullSafe(b["special_price"]))))
    feeds = F.concat_ws(" ", a["feed"], b["feed"])
    return pairs.groupBy("sales_org_id", "product_id").agg(
        F.count_if(feeds == "clearance clearance").alias("within_clearance"), F.count_if(feeds == "expiry expiry").alias("within_expiry"),
        F.count_if(feeds == "clearance expiry").alias("between_feeds"),
        F.min(F.least(a["discount_percentage"], b["discount_percentage"])).alias("lowest_discount"),
        F.max(F.greatest(a["discount_percentage"], b["discount_percentage"])).alias("highest_discount"))


def promotion_activity_daily(promotions: DataFrame, prices: DataFrame, clock: RunClock,
                             days: int = 14) -> DataFrame:
    """Active promotions, promoted SKUs and mean discount per org and UTC day.

    Each promotion is expanded only over the days of the window it is
    active on (at most ``days`` rows), then counted per (org, day).
    """
    first, last = clock.day(-(days - 1)), clock.today
    live = promotions.filter(F.col("status") != "cancelled")
    rows = live.join(prices.select("price_id", "sku", "org_id"), "price_id")
    start_day = utc_date_of_epoch("start_epoch")
    end_day = F.when(F.col("end_epoch").isNull(), date_lit(last)) \
        .otherwise(utc_date_of_epoch(F.col("end_epoch") - F.lit(1)))
    lo = F.greatest(start_day, date_lit(first))
    hi = F.least(end_day, date_lit(last))
    rows = rows.filter(lo <= hi).withColumn("day", F.explode(F.sequence(lo, hi)))
    return (rows.groupBy("org_id", "day")
            .agg(F.count(F.lit(1)).alias("promotions"), F.count_distinct("sku").alias("skus"),
                 F.avg("discount_pct").alias("mean_discount")))


def promotion_overlaps(promotions: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Pairs of live promotions on one price record whose [start, end)
    intervals overlap.

    Of two overlapping intervals, the later-starting one starts inside the
    other.  So each promotion with an end is expanded over the time buckets its
    interval covers (at most up to the latest start in the table), and joined
    on (price_id, bucket) with the promotions that *start* in that bucket.  Each
    pair meets in exactly one bucket, and only pairs with a start inside the
    other's bucket span are ever compared.  One without an end overlaps all
    that start after it, so it is joined on the price record and start alone.
    """
    live = (promotions.filter(F.col("status") != "cancelled")
            .select("promo_id", "price_id", "start_epoch", "end_epoch"))
    clip, width = live.agg(F.max("start_epoch")).scalar(), F.lit(bucket_seconds)

    def named(rows: DataFrame, side: str, *more: str | Column) -> DataFrame:
        return rows.select("price_id", F.col("promo_id").alias(f"{side}_id"), F.col("start_epoch").alias(f"{side}_start"),
                           F.col("end_epoch").alias(f"{side}_end"), *more)

    start_bucket = F.floor(F.col("start_epoch") / width)
    covered = F.explode(F.sequence(start_bucket, F.floor(F.least(F.col("end_epoch") - F.lit(1), clip) / width)))
    ended = named(live.filter(F.col("end_epoch") > F.col("start_epoch")), "a", covered.alias("bucket"))
    starts = named(live.filter(F.col("end_epoch").isNull() | (F.col("end_epoch") > F.col("start_epoch"))), "b", start_bucket.alias("bucket"))
    later = (F.col("b_start") > F.col("a_start")) | (
        (F.col("b_start") == F.col("a_start")) & (F.col("b_id") > F.col("a_id")))
    within = ended.join(starts, ["price_id", "bucket"]).filter(later & (F.col("b_start") < F.col("a_end"))).drop("bucket")
    after = named(live.filter(F.col("end_epoch").isNull()), "a").join(starts.drop("bucket"), "price_id").filter(later)
    return within.unionByName(after).select(
        "price_id", F.least("a_id", "b_id").alias("promo_a"), F.greatest("a_id", "b_id").alias("promo_b"),
        F.col("b_start").alias("overlap_start"), F.least("a_end", "b_end").alias("overlap_end"))
