"""Declared schemas of the operational source tables.

Tables are always read under these schemas, never inferred, so a column
that cannot be read as its declared type fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LONG, INT, STR, DBL = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(
        ("sku", LONG), ("title", STR), ("title_en", STR), ("category_code", STR),
        ("subcategory_code", STR), ("cuisine", STR), ("buyer_id", INT), ("buyer_name", STR),
        ("storage_type", STR), ("status", STR), ("tier", STR), ("category_id", INT),
        ("storage_class", INT), ("shelf_life", INT), ("check_shelf_life", INT),
        ("outbound_limit", INT), ("receiving_limit", INT), ("reminder_limit", INT),
    ),
    "categories": _struct(("code", STR), ("label", STR), ("label_en", STR)),
    "sites": _struct(
        ("site_id", INT), ("org_id", INT), ("title", STR), ("status", STR),
        ("time_zone", STR), ("is_active", INT), ("org_time_zone", STR),
    ),
    "lot_placements": _struct(
        ("sku", LONG), ("warehouse_id", INT), ("location_id", LONG), ("location_no", STR),
        ("location_type", INT), ("expire_epoch", LONG),
    ),
    "inventory_moves": _struct(
        ("move_id", LONG), ("inbound_id", LONG), ("sku", LONG), ("warehouse_id", INT),
        ("location_no", STR), ("move_type", STR), ("quantity", LONG), ("allocated_qty", LONG),
        ("moved_epoch", LONG),
    ),
    "stock_snapshots": _struct(
        ("sku", LONG), ("site_id", INT), ("day", DATE), ("available_qty", LONG),
        ("sellable_qty", LONG), ("avg_cost", DBL),
    ),
    "prices": _struct(
        ("price_id", LONG), ("sku", LONG), ("org_id", INT), ("price", DBL), ("base_price", DBL),
        ("list_cost", DBL), ("avg_cost", DBL), ("price_code", STR), ("updated_at", TS),
    ),
    "promotions": _struct(
        ("promo_id", LONG), ("price_id", LONG), ("start_epoch", LONG), ("end_epoch", LONG),
        ("discount_pct", DBL), ("status", STR),
    ),
    "availability_log": _struct(
        ("sku", LONG), ("org_id", INT), ("recorded_at", TS), ("available", INT),
    ),
    "forecasts": _struct(
        ("sku", LONG), ("site_id", INT), ("week_start", DATE), ("selling_local", STR),
        ("sold_this_week", LONG), ("sold_last_week", LONG),
    ),
    "order_lines": _struct(
        ("line_id", LONG), ("order_id", LONG), ("line_no", INT), ("sku", LONG), ("org_id", INT),
        ("order_day", DATE), ("delivery_day", DATE), ("quantity", LONG), ("payment_mode", STR),
        ("storage_type", STR), ("department", STR), ("placed_at", TS), ("updated_at", TS),
    ),
    "price_rules": _struct(
        ("rule_id", LONG), ("rule_type", STR), ("sku", LONG), ("category_id", INT),
        ("price_code", STR), ("floor_price", DBL), ("reason", STR), ("valid_from", DATE),
        ("valid_to", DATE),
    ),
}

#: Operational tables, which the snapshot load lands.
SOURCE_TABLES = tuple(SCHEMAS)

#: Archives and dated rules, which the audits read besides.
SCHEMAS |= {
    "dated_price_rules": _struct(
        ("rule_id", LONG), ("rule_type", STR), ("sku", LONG), ("category_id", INT), ("price_code", STR),
        ("floor_price", DBL), ("valid_from", DATE), ("valid_to", DATE),
    ),
    "published_markdowns": _struct(
        ("rec_id", LONG), ("run_at", TS), ("warehouse_id", INT), ("org_id", INT), ("sku", LONG),
        ("expire_epoch", LONG), ("days_to_ship", INT), ("qty_to_clear", LONG), ("recent_discount", DBL),
        ("sell_through", DBL), ("discount", DBL), ("base_price", DBL), ("promo_price", DBL),
        ("price_code", STR), ("class", STR),
    ),
    "disposal_moves": _struct(
        ("move_id", LONG), ("sku", LONG), ("warehouse_id", INT), ("location_no", STR), ("move_type", STR),
        ("reason", STR), ("quantity", LONG), ("moved_epoch", LONG),
    ),
}

ORDER_LINE_COLUMNS = tuple(SCHEMAS["order_lines"].fieldNames())

#: Columns of a warehouse mapping supplied as a file.
WAREHOUSE_MAPPING = _struct(("warehouse_id", INT), ("site_id", INT), ("org_id", INT))
