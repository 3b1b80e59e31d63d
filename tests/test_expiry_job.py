"""The expiry job's report, alert view and upload, with each rule option, against plain loops."""

from __future__ import annotations

import csv
import glob
import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from lotwise.config import Policies
from lotwise.operators.expiry import ALERT_VIEW_COLUMNS, UPLOAD_COLUMNS
from lotwise.plans.expiry import ExpiryRun, expiry_policy_comparison
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.tables import SourceTables
from tests.conftest import scale_dir

OPTIONS = ("default", "sum_bookings", "match_site", "match_department")


def with_option(option):
    policies = Policies()
    return policies if option == "default" else replace(policies, expiry=replace(policies.expiry, **{option: True}))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def job(spark, request):
    """The tables with made-up rules that hit some of the job's markdowns."""
    tables = SourceTables(spark, scale_dir(request.param))
    run = ExpiryRun(spark, tables)
    marked = run.markdowns.select("sku", "category_id", "category_code", "price_code").filter("price_code is not null").orderBy("sku").collect()
    exempt, pair = marked[0], marked[len(marked) // 2]
    rules = [(1, "exempt", exempt["sku"], None, None, None, None, None, None),
             (2, "restrict", None, pair["category_id"], pair["price_code"], None, None, None, None),
             (3, "restrict", None, 13, "Club", None, None, None, None), (4, "restrict", None, None, "Std", None, None, None, None)]
    tables.overrides["price_rules"] = spark.createDataFrame(rules, SCHEMAS["price_rules"])
    inputs = {name: [r.asDict() for r in getattr(run, name).collect()] for name in ("lots", "sites", "catalog", "bookings", "run_rate")}
    return tables, inputs, exempt["sku"], {(pair["category_id"], pair["price_code"])}


def expected(inputs, option, exempt, pairs):
    """(org, SKU, alert, amount to clear, discount) of every review row."""
    org_of = {s["warehouse_id"]: s["org_id"] for s in inputs["sites"]}
    rates = {(r["sku"], r["org_id"]): r["run_rate"] for r in inputs["run_rate"]}
    catalog, bookings, groups = defaultdict(list), defaultdict(list), defaultdict(list)
    for c in inputs["catalog"]:
        catalog[c["sku"], c["org_id"]].append(c)
    for b in inputs["bookings"]:
        bookings[b["sku"], b["org_id"]].append((b["order_day"], b["booking"]))
    if option == "sum_bookings":
        bookings = {k: [(None, sum(n for _, n in days))] for k, days in bookings.items()}
    for lot in inputs["lots"]:
        org = org_of.get(lot["warehouse_id"])
        key = (lot["sku"], org)
        rows = [c for c in catalog.get(key, []) if option != "match_site" or c["site_id"] == lot["warehouse_id"]] if org is not None else []
        for c in rows or [defaultdict(lambda: None)]:
            for day, booked in (bookings.get(key) if org is not None else None) or [(None, 0)]:
                groups[lot["warehouse_id"], org, lot["sku"], lot["expire_epoch"] if org is None else None].append((lot, c, day, booked))
    out = Counter()
    for (_, org, sku, _), rows in groups.items():
        total = 0
        for lot, c, _, booked in sorted(rows, key=lambda r: (r[0]["expire_epoch"], r[1]["site_id"] or 0, r[1]["price_id"] or 0, str(r[2] or ""))):
            total = lot["quantity"] - booked if org is None else total + lot["quantity"] - booked
            rate, left = rates.get((sku, org)), lot["days_left"]
            stock = c["available_qty"] if org == 4 else lot["quantity"]
            doi = stock / rate if rate and stock is not None else None
            alert = "N/A" if not rate else "Y" if doi is not None and doi > left else "N"
            amount = total if not rate else math.ceil((doi - left) * rate) if alert == "Y" else 0
            cost, base = c["list_cost"], c["base_price"]
            if None not in (cost, c["avg_cost"]) and c["avg_cost"] > cost:
                cost = c["avg_cost"]
            gm = round((1 - cost / base) * 100) / 100 * 100 if cost is not None and base else None
            discount = 0.0
            if alert == "N/A":
                discount = 5.0 if gm is None or gm < 32 else 15.0 if gm >= 38 else 10.0
            elif alert == "Y" and left < lot["shelf_life"] and gm is not None and lot["shelf_life"] != lot["outbound_limit"]:
                ratio = left / (lot["shelf_life"] - lot["outbound_limit"])
                discount = 5.0 * round((gm - gm * ratio) / (100 - gm * ratio) * 100 * (doi - left) / doi / 5)
            barred = (c["category_id"], c["price_code"]) in pairs or (
                option == "match_department" and c["price_code"] == "Club" and (c["category_code"] or "")[:2] == "13")
            if discount > 0 and sku != exempt and not barred:
                out[org, sku, alert, amount, discount] += 1
    return out


@pytest.mark.parametrize("option", OPTIONS)
def test_review_rows_follow_the_rules(spark, job, option):
    tables, inputs, exempt, pairs = job
    rows = ExpiryRun(spark, tables, policies=with_option(option)).review.collect()
    assert Counter((r["org_id"], r["sku"], r["alert"], r["amount_to_clear"], r["discount"]) for r in rows) == expected(inputs, option, exempt, pairs)


def test_comparison_counts_the_review_rows(spark, job):
    tables, inputs, exempt, pairs = job
    found = {(r["setting"], r["org_id"]): tuple(r)[2:] for r in expiry_policy_comparison(spark, tables).collect()}
    sums = defaultdict(lambda: [0, 0, 0])
    for option in OPTIONS:
        for (org, _, alert, amount, _), times in expected(inputs, option, exempt, pairs).items():
            for i, n in enumerate((1, alert == "Y", amount if alert == "Y" else 0)):
                sums[option, org][i] += n * times
    assert found == {k: tuple(v) for k, v in sums.items()}


def test_published_outputs_agree_with_the_report(spark, job, out_dir):
    tables, inputs, exempt, pairs = job
    run = ExpiryRun(spark, tables)
    upload = run.publish(out_dir).collect()

    def written(name):
        return spark.read.parquet(run.last_run.path(name))

    alerted = [r for r in written("full_report").collect() if r["alert"] == "Y"]
    assert Counter((r["org_id"], r["sku"], r["alert"], r["amount_to_clear"], r["discount"]) for r in written("full_report").collect()) == expected(inputs, "default", exempt, pairs)
    assert written("alert_view").columns == ALERT_VIEW_COLUMNS and written("alert_view").count() == len(alerted)
    assert written("review_table").columns == [*ALERT_VIEW_COLUMNS, *UPLOAD_COLUMNS]
    offers = Counter((r["org_id"], r["sku"], r["discount"], r["amount_to_clear"]) for r in alerted)
    assert Counter((r["sales_org_id"], r["product_id"], r["discount_percentage"], r["limit_quantity"]) for r in upload) == offers
    assert {tuple(r)[3:10] for r in upload} <= {(1.0, 5, "2022-07-28 00:01:00", "2022-07-30 23:59:00", "Y", "N", "Expiring Control")}
    files = glob.glob(f"{run.last_run.path('upload_feed')}/*.csv")
    rows = [row for f in files for row in csv.reader(open(f, encoding="utf-8"))]
    assert rows[0] == UPLOAD_COLUMNS and len(rows) == len(upload) + 1
