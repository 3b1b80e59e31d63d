"""Price-side operators and business rules held as data.

Rules come from the ``price_rules`` table: ``exempt`` (SKUs never marked
down, permanently or for a season), ``floor`` (lowest allowed promo price)
and ``restrict`` ((category, price code) pairs that may not be promoted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, gross_margin_pct, higher_or_first, round2
from lotwise.operators.relational import latest_per_group


def gross_margin(prices: DataFrame) -> DataFrame:
    """Margin in whole percent per price record, on the higher of list and
    average cost (a missing list cost gives no cost)."""
    base = F.coalesce("base_price", "price")
    cost = higher_or_first("list_cost", "avg_cost")
    return prices.select("price_id", "sku", "org_id", base.alias("base_price"), cost.alias("cost")) \
        .withColumn("gm", gross_margin_pct("cost", "base_price"))


def price_ending(prices: DataFrame) -> DataFrame:
    """A price whose cents round to .09 drops by ten cents."""
    cents = round2(F.col("price") - F.floor("price"))
    ending = F.when(cents == F.lit(0.09), F.col("price") - F.lit(0.10)).otherwise(F.col("price"))
    return prices.select("price_id", "price", ending.alias("ending_price"))


def current_prices(prices: DataFrame) -> DataFrame:
    """Newest price record per (sku, org) (ties: higher price id) and the
    number of records of the pair."""
    # The newest record is found by its id alone, with hash aggregates.
    newest = (prices.groupBy("sku", "org_id", "updated_at").agg(F.max("price_id").alias("price_id"), F.count(F.lit(1)).alias("records"))
              .groupBy("sku", "org_id").agg(F.max_by("price_id", "updated_at").alias("price_id"), F.sum("records").alias("records")))
    return prices.join(newest.select("price_id", "records"), "price_id").select(
        "sku", "org_id", "price_id", "price", "base_price", "list_cost", "avg_cost", "price_code", "updated_at", "records")


def recent_discount(promotions: DataFrame, prices: DataFrame, pool_skus: DataFrame,
                    clock: RunClock) -> DataFrame:
    """Discount of the latest-starting promotion per pooled (sku, org) among
    promotions starting after T-1 00:00 UTC (future ones included).

    Ties on the start go to the higher discount; a missing discount ranks
    below any value.
    """
    since = clock.midnight_epoch(-1)
    promos = promotions.filter(F.col("start_epoch") > F.lit(since)).select("price_id", "start_epoch", "discount_pct")
    pr = prices.select("price_id", "sku", "org_id").join(pool_skus, "sku", "left_semi")
    return latest_per_group(promos.join(pr, "price_id"), ["sku", "org_id"], "start_epoch", "discount_pct")


def sku_exemptions(price_rules: DataFrame, clock: RunClock) -> DataFrame:
    """SKUs exempt from markdowns on T: 'permanent' when one of their rules
    has no dates, else 'seasonal'."""
    t = date_lit(clock.today)
    rules = price_rules.filter(
        (F.col("rule_type") == "exempt") & F.col("sku").isNotNull()
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= t)))
    permanent = F.col("valid_from").isNull() & F.col("valid_to").isNull()
    return (rules.groupBy("sku").agg(F.max(permanent.cast("int")).alias("_perm"))
            .select("sku", F.when(F.col("_perm") == 1, "permanent").otherwise("seasonal").alias("kind")))


def restrict_rules(price_rules: DataFrame) -> DataFrame:
    """(category_id, price_code) pairs that may not be promoted.  Rules with
    a missing side match nothing and are left out."""
    return (price_rules.filter((F.col("rule_type") == "restrict") & F.col("category_id").isNotNull()
                               & F.col("price_code").isNotNull())
            .select("rule_id", "category_id", "price_code"))


def category_restrictions(price_rules: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Price records whose (category, price code) is a restricted pair."""
    rules = restrict_rules(price_rules)
    rows = prices.select("price_id", "sku", "org_id", "price_code") \
        .join(products.select("sku", "category_id"), "sku")
    return rows.join(rules, ["category_id", "price_code"]).select(
        "price_id", "rule_id", "sku", "org_id", "category_id", "price_code")


def floor_prices(price_rules: DataFrame) -> DataFrame:
    """Per SKU, the floor price of its newest floor rule (highest rule id)."""
    floors = price_rules.filter((F.col("rule_type") == "floor") & F.col("sku").isNotNull())
    return latest_per_group(floors, ["sku"], "rule_id", "floor_price")
