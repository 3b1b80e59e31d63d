"""Row validation and source data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENT_MODES = ("F", "P", "C", "R")

REQUIRED_LINE_FIELDS = ("line_id", "order_id", "sku", "order_day", "quantity", "payment_mode", "updated_at")


def order_line_reject_reason(required=REQUIRED_LINE_FIELDS, modes=PAYMENT_MODES):
    """The first failing check of an order line, or NULL when it is valid:
    null_field, negative_quantity, bad_payment_mode, delivery_before_order."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return (F.when(missing, F.lit("null_field"))
            .when(F.col("quantity") < 0, F.lit("negative_quantity"))
            .when(~F.col("payment_mode").isin(*modes), F.lit("bad_payment_mode"))
            .when(F.col("delivery_day").isNotNull() & (F.col("delivery_day") < F.col("order_day")),
                  F.lit("delivery_before_order")))


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Every order line with ``reject_reason`` (NULL for valid rows)."""
    return lines.withColumn("reject_reason", order_line_reject_reason())


def _count(name: str, table: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "violations")


def source_validation(products: DataFrame, sites: DataFrame, lots: DataFrame, moves: DataFrame,
                      snapshots: DataFrame, prices: DataFrame, promotions: DataFrame,
                      lines: DataFrame) -> DataFrame:
    """Rows breaking each referential or value rule, one row per check.

    Key checks are anti joins (a NULL key never matches, so it counts as
    missing); each check is one aggregate, and the ten single-row results
    are stacked.
    """
    skus = products.select("sku").distinct()
    site_ids = sites.select(F.col("site_id").alias("warehouse_id")).distinct()
    disc = F.col("discount_pct")
    checks = [
        _count("lots_unknown_sku", "lot_placements", lots.select("sku").join(skus, "sku", "left_anti")),
        _count("lots_unknown_warehouse", "lot_placements",
               lots.select("warehouse_id").join(site_ids, "warehouse_id", "left_anti")),
        _count("lots_no_expiry", "lot_placements",
               lots.filter(F.col("expire_epoch").isNull() | (F.col("expire_epoch") == 0))),
        _count("moves_no_location", "inventory_moves", moves.filter(F.col("location_no").isNull())),
        snapshots.distinct().agg(
            (snapshots.agg(F.count(F.lit(1))).scalar() - F.count(F.lit(1))).cast("long").alias("violations"))
        .select(F.lit("snapshot_repeats").alias("check_name"), F.lit("stock_snapshots").alias("table_name"),
                "violations"),
        _count("prices_no_base", "prices", prices.filter(F.col("base_price").isNull())),
        _count("promotions_unknown_price", "promotions",
               promotions.select("price_id").join(prices.select("price_id"), "price_id", "left_anti")),
        _count("promotions_bad_discount", "promotions",
               promotions.filter(disc.isNull() | (disc <= 0) | (disc >= 100) | ((disc % 5) != 0))),
        _count("orders_unknown_sku", "order_lines", lines.select("sku").join(skus, "sku", "left_anti")),
        _count("orders_null_org", "order_lines", lines.filter(F.col("org_id").isNull())),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("null_key_rows", T.LongType()),
])


def load_report(name: str, df: DataFrame) -> DataFrame:
    """Rows read and rows with a NULL first column of one landed table."""
    key = df.columns[0]
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                  F.count(F.when(F.col(key).isNull(), F.lit(1))).cast("long").alias("null_key_rows")) \
        .select(F.lit(name).alias("table_name"), "row_count", "null_key_rows")
