"""Loads and backfills: exact round trips, idempotent merges and resumable
backfills, checked on the odd tables (nulls, repeated rows, repeated keys)
and sf0.01."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.plans import clearance, loads
from lotwise.sources.publish import committed_run, read_published
from lotwise.sources.schemas import ORDER_LINE_COLUMNS, SOURCE_TABLES
from lotwise.sources.tables import SourceTables, check_columns
from tests.conftest import scale_dir


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((0, "") if v is None else (1, str(v)) for v in t))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_snapshot_load_round_trips_every_table(spark, scale):
    folder = scale_dir(scale)
    root = tempfile.mkdtemp(prefix="lotwise-land-")
    report = {r["table_name"]: r for r in loads.source_snapshot_load(spark, folder, root=root).collect()}
    tables = SourceTables(spark, folder)
    assert set(report) == set(SOURCE_TABLES)
    for name in SOURCE_TABLES:
        source = tables.table(name)
        landed = read_published(spark, root, "source_snapshot", name, None)
        assert landed.schema == source.schema, name
        assert rows_of(landed) == rows_of(source), name
        key = source.columns[0]
        assert report[name]["row_count"] == source.count()
        assert report[name]["null_key_rows"] == source.filter(source[key].isNull()).count()


def test_missing_or_retyped_columns_fail_the_check(spark):
    folder = tempfile.mkdtemp(prefix="lotwise-land-")
    spark.sql("select '11' code, 5 label").write.parquet(f"{folder}/categories.parquet")
    with pytest.raises(ValueError, match=r"label \(string, found int\), label_en \(string, found none\)"):
        check_columns(spark, f"{folder}/categories.parquet", "categories")


def newest_lines(rows):
    best = {}
    for r in rows:
        if r["line_id"] not in best or r["updated_at"] > best[r["line_id"]]["updated_at"]:
            best[r["line_id"]] = r
    return sorted(tuple(r[c] for c in ORDER_LINE_COLUMNS) for r in best.values())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_upsert_is_idempotent_and_split_invariant(spark, scale):
    folder = scale_dir(scale)
    feed = SourceTables(spark, folder).order_lines
    expected = newest_lines(feed.collect())

    whole = tempfile.mkdtemp(prefix="lotwise-upsert-")
    table = loads.order_lines_upsert(spark, folder, root=whole)
    assert sorted(tuple(r) for r in table.select(*ORDER_LINE_COLUMNS).collect()) == expected
    again = loads.order_lines_upsert(spark, folder, root=whole)
    assert sorted(tuple(r) for r in again.select(*ORDER_LINE_COLUMNS).collect()) == expected

    split = tempfile.mkdtemp(prefix="lotwise-upsert-")
    merger = loads.CurrentLinesTable(spark, split)
    # Versions of one line land in either batch, so newer versions often
    # arrive before older ones.
    half = F.pmod(F.hash("line_id", "updated_at"), F.lit(2)) == 0
    merger.merge(feed.filter(half))
    merger.merge(feed.filter(~half))
    merged = merger.read()
    assert sorted(tuple(r) for r in merged.select(*ORDER_LINE_COLUMNS).collect()) == expected


def test_order_lines_load_splits_valid_and_quarantined_rows(spark):
    folder = scale_dir("odd")
    root = tempfile.mkdtemp(prefix="lotwise-load-")
    checked = loads.order_lines_load(spark, folder, root=root)
    source = SourceTables(spark, folder).order_lines
    assert checked.count() == source.count()
    valid = read_published(spark, root, "order_lines_load", "valid", None)
    quarantine = read_published(spark, root, "order_lines_load", "quarantine", None)
    assert valid.count() + quarantine.count() == source.count()
    assert quarantine.filter("reject_reason is null").count() == 0
    for r in quarantine.collect():
        if r["reject_reason"] == "negative_quantity":
            assert r["quantity"] < 0
        if r["reject_reason"] == "delivery_before_order":
            assert r["delivery_day"] < r["order_day"]


def test_backfill_resumes_and_matches_single_runs(spark):
    folder = scale_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="lotwise-backfill-")
    instants = [dt.datetime(2022, 7, d, 15, 0, 0, tzinfo=dt.timezone.utc) for d in (25, 26, 27)]
    loads.markdown_backfill(spark, folder, instants[:2], root=root)
    own = loads.feed_root(spark, folder, root)
    first_runs = [committed_run(spark, own, "markdown_backfill", i) for i in instants[:2]]
    out = loads.markdown_backfill(spark, folder, instants, root=root)
    # The two finished instants were skipped, the third was added.
    assert [committed_run(spark, own, "markdown_backfill", i) for i in instants[:2]] == first_runs
    assert committed_run(spark, own, "markdown_backfill", instants[2]) is not None
    for instant in instants:
        clock = RunClock.of(instant)
        single = clearance.ClearanceRun(spark, folder, clock).regional_schedule()
        part = out.filter(out.as_of == clock.instant.replace(tzinfo=None)).drop("as_of")
        assert rows_of(part, single.columns) == rows_of(single), instant


def test_backfills_of_two_folders_do_not_mix(spark):
    root = tempfile.mkdtemp(prefix="lotwise-backfill-")
    instant = dt.datetime(2022, 7, 27, 15, 0, 0, tzinfo=dt.timezone.utc)
    for folder in map(scale_dir, ("sf0.001", "sf0.01")):
        out = loads.markdown_backfill(spark, folder, [instant], root=root)
        single = clearance.ClearanceRun(spark, folder, RunClock.of(instant)).regional_schedule()
        assert rows_of(out, single.columns) == rows_of(single)


def test_past_runs_ignore_later_versions(spark):
    """A run as known at an instant equals a run over a feed cut off there."""
    folder = scale_dir("sf0.01")
    instants = [dt.datetime(2022, 7, d, 15, 0, 0, tzinfo=dt.timezone.utc) for d in (22, 26)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in loads.backfill_as_known(spark, folder, instants, tempfile.mkdtemp(prefix="lotwise-known-")).collect()}
    tables, expected = SourceTables(spark, folder), {}
    for instant in instants:
        cut = tables.order_lines.filter(F.col("updated_at") < F.lit(instant))
        for basis, given in (("all", tables), ("known", SourceTables(spark, folder, overrides={"order_lines": cut}))):
            rows = clearance.ClearanceRun(spark, given, instant).review.select("org_id", "discount", "qty_to_clear").collect()
            for org in {r["org_id"] for r in rows}:
                own = [r for r in rows if r["org_id"] == org]
                expected[instant.replace(tzinfo=None), basis, org] = (
                    len(own), pytest.approx(sum(r["discount"] for r in own) / len(own)), sum(r["qty_to_clear"] for r in own))
    assert found == expected
    assert {k[2]: v for k, v in found.items() if k[1] == "all"} != {k[2]: v for k, v in found.items() if k[1] == "known"}


def mapping_file(folder, text):
    path = f"{folder}/mapping.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def test_a_supplied_mapping_places_the_pool(spark, out_dir):
    folder = scale_dir("sf0.01")
    pool = Counter(r["warehouse_id"] for r in clearance.clearance_pool(spark, folder).collect())
    some = sorted(pool)[:2]
    path = mapping_file(out_dir, "note,org_id,warehouse_id,site_id\n" + "".join(f"x,7,{w},{w + 1}\n" for w in [*some, 900]))
    rows = {r["warehouse_id"]: (r["site_id"], r["org_id"], r["mapped"], r["lots"]) for r in loads.warehouse_mapping_import(spark, folder, path).collect()}
    assert rows == {w: (w + 1, 7, True, n) if w in some else (None, None, False, n) for w, n in pool.items()} | {900: (901, 7, True, 0)}


@pytest.mark.parametrize("text", ["warehouse_id,site_id,org_id\n1,1,1\n1,2,2\n", "warehouse_id,site_id,org_id\n1,1.5,1\n",
                                  "warehouse_id,site_id,org_id\n1,1,north\n", "warehouse_id,site_id,org_id\n1,,1\n", "warehouse_id,site_id\n1,1\n"])
def test_faulty_mappings_fail(spark, out_dir, text):
    with pytest.raises(Exception):
        loads.read_warehouse_mapping(spark, mapping_file(out_dir, text)).collect()
