"""Expiry control: which chilled lots will outlast their days left, and how
far their price should drop.

The chain keeps one wide frame of lot positions (a lot paired with its
catalog row and booking day) and adds columns step by step; the query
functions select the columns they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import ExpiryPolicy, Publishing, RunClock
from lotwise.functions import (
    code_label, gross_margin_pct, higher_or_first, id_label, margin_decay_discount, round2,
    safe_divide, snap_nearest,
)
from lotwise.operators.inventory import latest_site_stock
from lotwise.operators.relational import running_sum

CATALOG_COLUMNS = [
    "sku", "site_id", "org_id", "site_label", "title", "title_en", "category_code", "category_id",
    "department", "category", "subcategory", "owner", "storage_type", "status", "tier", "price_id",
    "price_code", "price", "base_price", "list_cost", "avg_cost", "available_qty",
]


def sku_catalog(snapshots: DataFrame, products: DataFrame, categories: DataFrame, sites: DataFrame,
                prices: DataFrame, clock: RunClock, policy: ExpiryPolicy = ExpiryPolicy()) -> DataFrame:
    """Chilled SKUs stocked at each site with names, department labels,
    owner, prices, costs and available units.

    The category table is joined three times (department, category,
    subcategory); like sites it is a small dimension that the planner
    broadcasts by its measured size.
    """
    stock = latest_site_stock(snapshots, clock.today).select("sku", "site_id", "available_qty")
    dept = F.substring("category_code", 1, 2)
    prod = products.filter((dept == policy.department) & (F.col("storage_type") == policy.storage_type)
                           & F.col("cuisine").isin(*policy.cuisines))
    rows = stock.join(prod, "sku")
    site = sites.select("site_id", "org_id", F.col("title").alias("_site_title"))
    rows = rows.join(site, "site_id", "left")
    cats = categories.select("code", "label_en")

    def label(code_col, name):
        c = cats.select(F.col("code").alias(f"_{name}_code"), F.col("label_en").alias(f"_{name}_label"))
        return c, F.col(f"_{name}_code") == code_col

    for name, code_col in (("d", dept), ("c", F.substring("category_code", 1, 4)),
                           ("s", F.col("subcategory_code"))):
        c, cond = label(code_col, name)
        rows = rows.join(c, cond, "left")
    pr = prices.select(F.col("sku").alias("_p_sku"), F.col("org_id").alias("_p_org"), "price_id",
                       "price_code", "price", "base_price", "list_cost", "avg_cost")
    rows = rows.join(pr, (F.col("sku") == F.col("_p_sku")) & (F.col("org_id") == F.col("_p_org")), "left")
    return rows.select(
        "sku", "site_id", "org_id", id_label("site_id", "_site_title").alias("site_label"),
        "title", "title_en", "category_code", "category_id",
        code_label(dept, "_d_label").alias("department"),
        code_label(F.substring("category_code", 1, 4), "_c_label").alias("category"),
        F.coalesce(code_label(F.substring("subcategory_code", 1, 6), "_s_label"), F.lit("")).alias("subcategory"),
        id_label("buyer_id", "buyer_name").alias("owner"),
        "storage_type", "status", "tier", "price_id", "price_code", "price",
        F.coalesce("base_price", "price").alias("base_price"), "list_cost", "avg_cost", "available_qty",
    )


def lot_positions(lots: DataFrame, sites: DataFrame, catalog: DataFrame, bookings: DataFrame,
                  run_rate: DataFrame, policy: ExpiryPolicy = ExpiryPolicy()) -> DataFrame:
    """Every shippable lot with its org, catalog rows, booking days and run rate.

    ``sites`` is ``active_sites``.  A lot pairs with every catalog row of its
    (sku, org) and then with every booking day; missing matches keep the
    lot once with NULLs (booking 0).  A NULL org matches nothing.  The policy
    can restrict a lot to its own site's catalog rows, and sum the booking days.
    """
    org = sites.select("warehouse_id", "org_id")
    rows = lots.join(org, "warehouse_id", "left")
    cat = catalog.select(
        "sku", "org_id", F.col("site_id").alias("catalog_site_id"), "price_id", "available_qty",
        "base_price", "list_cost", "avg_cost", "site_label", "title", "title_en", "department",
        "category", "subcategory", "status", "tier", "owner", "category_code", "category_id", "price_code")
    if policy.match_site:
        cat = cat.withColumn("warehouse_id", F.col("catalog_site_id"))
    rows = rows.join(cat, ["sku", "org_id", *(["warehouse_id"] if policy.match_site else [])], "left")
    book = bookings.select("sku", "org_id", F.col("order_day").alias("booking_day"), "booking")
    if policy.sum_bookings:
        book = book.groupBy("sku", "org_id").agg(F.lit(None).cast("date").alias("booking_day"), F.sum("booking").alias("booking"))
    rows = rows.join(book, ["sku", "org_id"], "left").withColumn(
        "booking", F.coalesce("booking", F.lit(0)).cast("long"))
    return rows.join(run_rate.select("sku", "org_id", "run_rate"), ["sku", "org_id"], "left")


def cumulative_exposure(positions: DataFrame) -> DataFrame:
    """Running total of (quantity - booking) per (warehouse, org, sku),
    earliest expiry first, then catalog site, price id and booking day.

    The total is computed in two levels split by expiry (see
    ``relational.running_sum``), so a SKU with many positions in one
    warehouse is never sorted in a single task.
    """
    return running_sum(positions, ["warehouse_id", "org_id", "sku"], "expire_epoch",
                       ["catalog_site_id", "price_id", "booking_day"],
                       F.col("quantity") - F.col("booking"), "running_total")


def days_of_inventory(positions: DataFrame, policy: ExpiryPolicy = ExpiryPolicy()) -> DataFrame:
    """Days the stock behind a position lasts at the run rate; the policy's
    org measures its available units instead of the lot's."""
    stock = F.when(F.col("org_id") == policy.available_org, F.col("available_qty")).otherwise(F.col("quantity"))
    return positions.withColumn("doi", safe_divide(stock, "run_rate"))


def expiry_alerts(df: DataFrame) -> DataFrame:
    """Alert 'N/A' without a run rate, 'Y' when DOI exceeds days left (with
    the units to clear), else 'N'."""
    no_rate = F.col("run_rate").isNull() | (F.col("run_rate") == 0)
    over = F.col("doi") > F.col("days_left")
    alert = F.when(no_rate, F.lit("N/A")).when(over, F.lit("Y")).otherwise(F.lit("N"))
    amount = F.when(no_rate, F.col("running_total")) \
        .when(over, F.ceil((F.col("doi") - F.col("days_left")) * F.col("run_rate"))) \
        .otherwise(F.lit(0))
    return df.withColumns({"alert": alert, "amount_to_clear": amount.cast("long")})


def expiry_markdown(df: DataFrame, policy: ExpiryPolicy = ExpiryPolicy()) -> DataFrame:
    """Markdown per alerted position: excess-weighted margin decay for 'Y',
    margin tiers for 'N/A'; rows without a positive discount drop."""
    out = df.withColumn("cost", higher_or_first("list_cost", "avg_cost"))
    out = out.withColumn("gm", gross_margin_pct("cost", "base_price"))
    ratio = safe_divide("days_left", F.col("shelf_life") - F.col("outbound_limit"))
    decay = margin_decay_discount("gm", ratio)
    excess = safe_divide(F.col("doi") - F.col("days_left"), "doi")
    weighted = snap_nearest(decay * excess, 5.0)
    tier = F.lit(policy.fallback_discount)
    for minimum, discount in reversed(policy.margin_tiers):
        tier = F.when(F.col("gm") >= minimum, F.lit(discount)).otherwise(tier)
    discount = (F.when((F.col("alert") == "Y") & (F.col("days_left") < F.col("shelf_life")), weighted)
                .when(F.col("alert") == "Y", F.lit(0.0))
                .when(F.col("alert") == "N/A", tier)
                .otherwise(F.lit(0.0)))
    out = out.withColumn("discount", discount).filter(F.col("discount") > 0)
    return out.withColumn("promo_price",
                          round2(F.col("base_price") * (F.lit(100.0) - F.col("discount")) / F.lit(100.0)))


REVIEW_COLUMNS = [
    "alert", "amount_to_clear", "discount", "doi", "days_left", "outbound_limit_date", "running_total",
    "booking", "org_id", "site_label", "warehouse_label", "sku", "title", "title_en", "department",
    "category", "subcategory", "status", "tier", "quantity", "run_rate", "shelf_life",
    "receiving_limit", "outbound_limit", "receipt_date", "owner", "list_cost", "base_price",
    "avg_cost", "gm", "available_qty",
]

ALERT_VIEW_COLUMNS = [
    "alert", "discount", "doi", "days_left", "outbound_limit_date", "amount_to_clear", "org_id",
    "sku", "title", "title_en", "department", "quantity", "run_rate", "shelf_life",
    "receiving_limit", "outbound_limit", "receipt_date",
]

UPLOAD_COLUMNS = [
    "sales_org_id", "product_id", "discount_percentage", "special_price", "max_order_quantity",
    "start_time", "end_time", "is_lighting_deal", "price_priority", "reason", "limit_quantity",
]


def expiry_review(markdowns: DataFrame, sites: DataFrame, exemptions: DataFrame,
                  restrictions: DataFrame, policy: ExpiryPolicy = ExpiryPolicy()) -> DataFrame:
    """The review report: markdown rows minus exempt SKUs and restricted
    (category, price code) pairs, with the warehouse label."""
    from lotwise.operators.clearance import without_exempt_and_restricted

    department = F.substring("category_code", 1, 2).try_cast("int") if policy.match_department else None
    out = without_exempt_and_restricted(markdowns, exemptions, restrictions, F.col("category_id"), department)
    wh = sites.select(F.col("site_id").alias("warehouse_id"), F.col("title").alias("_wh_title"))
    out = out.join(wh, "warehouse_id", "left")
    out = out.withColumn("warehouse_label", id_label("warehouse_id", "_wh_title"))
    return out.select(*REVIEW_COLUMNS)


def expiry_upload(review: DataFrame, publishing: Publishing = Publishing()) -> DataFrame:
    """Lightning-deal upload rows from the alerted review rows."""
    return review.filter(F.col("alert") == "Y").select(
        F.col("org_id").alias("sales_org_id"), F.col("sku").alias("product_id"),
        F.col("discount").alias("discount_percentage"),
        F.lit(publishing.special_price).alias("special_price"),
        F.lit(publishing.max_order_quantity).cast("int").alias("max_order_quantity"),
        F.lit(publishing.start_time).alias("start_time"), F.lit(publishing.end_time).alias("end_time"),
        F.lit(publishing.is_lighting_deal).alias("is_lighting_deal"),
        F.lit(publishing.price_priority).alias("price_priority"),
        F.lit(publishing.reason).alias("reason"),
        F.col("amount_to_clear").alias("limit_quantity"))


def expiry_exposure_summary(alerts: DataFrame) -> DataFrame:
    """Units at risk by org and department, with org subtotals and a grand
    total (a rollup; rolled-up levels are told apart from real NULLs by the
    grouping id)."""
    rows = alerts.filter(F.col("alert") == "Y")
    agg = rows.rollup("org_id", "department").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("positions"),
        F.count_distinct("warehouse_id", "sku", "expire_epoch").alias("lots"),
        F.sum("amount_to_clear").alias("units_to_clear"))
    level = F.when(F.col("_g") == 0, "org_department").when(F.col("_g") == 1, "org").otherwise("total")
    return agg.select(level.alias("level"), "org_id", "department", "positions", "lots",
                      F.coalesce("units_to_clear", F.lit(0)).cast("long").alias("units_to_clear"))
