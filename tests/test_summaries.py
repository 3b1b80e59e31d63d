"""Roll-ups recomputed in Python from the rows they summarise."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lotwise.plans import clearance, expiry
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clearance_summary_counts_candidates_and_review_rows(spark, scale):
    folder = scale_dir(scale)
    cands = clearance.clearance_candidates(spark, folder).collect()
    review = clearance.clearance_review_table(spark, folder).collect()
    exp = {}
    for org in {c["org_id"] for c in cands}:
        rows = [r for r in review if r["org_id"] == org]
        exp[org] = (sum(1 for c in cands if c["org_id"] == org), len(rows),
                    round(sum(r["discount"] for r in rows) / len(rows), 6) if rows else None,
                    sum(r["qty_to_clear"] for r in rows), sum(1 for r in rows if r["class"] == "change"))
    got = {r["org_id"]: (r["candidates"], r["recommended"],
                         None if r["mean_discount"] is None else round(r["mean_discount"], 6),
                         r["units_to_clear"], r["changes"])
           for r in clearance.clearance_summary(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exposure_summary_rolls_up_alerted_positions(spark, scale):
    folder = scale_dir(scale)
    alerts = [r for r in expiry.expiry_alerts(spark, folder).collect() if r["alert"] == "Y"]
    dept = {(r["sku"], r["org_id"], r["site_id"], r["price_id"]): r["department"]
            for r in expiry.sku_catalog(spark, folder).collect()}
    groups = defaultdict(list)
    for a in alerts:
        d = dept.get((a["sku"], a["org_id"], a["catalog_site_id"], a["price_id"]))
        groups[("org_department", a["org_id"], d)].append(a)
        groups[("org", a["org_id"], None)].append(a)
        groups[("total", None, None)].append(a)
    exp = {k: (len(v), len({(a["warehouse_id"], a["sku"], a["expire_epoch"]) for a in v}),
               sum(a["amount_to_clear"] for a in v)) for k, v in groups.items()}
    got = {(r["level"], r["org_id"], r["department"]): (r["positions"], r["lots"], r["units_to_clear"])
           for r in expiry.expiry_exposure_summary(spark, folder).collect()}
    assert got == exp
