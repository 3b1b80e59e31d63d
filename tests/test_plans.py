"""Plan checks: no Python in the physical plans, and filters and column
pruning reach the order-line scan."""

from __future__ import annotations

import re

import pytest

from lotwise.plans import analytics, audits, clearance, expiry
from tests.conftest import scale_dir

QUERIES = [
    clearance.clearance_review_table, clearance.promotion_schedule, expiry.expiry_review_table,
    expiry.cumulative_exposure, analytics.department_daily_sales, analytics.fefo_expected_waste,
    analytics.promotion_overlaps, analytics.order_reach_approx, analytics.markdown_sales_lift,
]


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_the_plan(spark, capsys, query):
    plan = formatted_plan(query(spark, scale_dir("sf0.001")), capsys)
    assert "Scan" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("query", [clearance.current_prices, clearance.recent_discount], ids=lambda q: q.__name__)
def test_newest_records_are_found_without_sorting_all_rows(spark, capsys, query):
    assert "SortAggregate" not in formatted_plan(query(spark, scale_dir("sf0.001")), capsys)


def test_availability_log_is_read_for_the_days_in_question(spark, capsys):
    plan = formatted_plan(analytics.stockout_days(spark, scale_dir("sf0.001")), capsys)
    scan = next(b for b in plan.split("\n\n") if "Scan parquet" in b and "recorded_at" in b)
    assert "GreaterThanOrEqual(recorded_at,2022-07-11" in scan and "LessThan(recorded_at,2022-07-29" in scan


def test_wanted_stock_days_are_joined_by_value(spark, capsys):
    plan = formatted_plan(clearance.stock_with_cost(spark, scale_dir("sf0.001")), capsys)
    assert re.search(r"Left keys \[2\]: \[site_id#\d+, day#\d+\]", plan)


def test_days_of_recommendations_are_not_broadcast(spark, capsys):
    plan = formatted_plan(audits.markdown_outcome(spark, scale_dir("sf0.001")), capsys)
    join = next(b for b in plan.split("\n\n") if re.search(r"Left keys \[3\]: \[sku#\d+L, org_id#\d+, order_day#\d+\]", b))
    assert "SortMergeJoin" in join


def test_order_line_scan_is_pruned_and_filtered(spark, capsys):
    plan = formatted_plan(analytics.department_daily_sales(spark, scale_dir("sf0.001")), capsys)
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "order_lines" in block]
    assert scans
    wide = [s for s in scans if "payment_mode" in s]
    assert any("EqualTo(payment_mode,F)" in s for s in wide)
    # Columns the query never uses stay out of every order-line scan.
    assert all("placed_at" not in s.split("ReadSchema")[-1] for s in scans)
