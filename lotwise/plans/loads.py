"""Landing and maintaining the source data: validated order-line loads, the
current-lines table, snapshot landing, data-quality checks and the
clearance backfill.

Outputs are published through ``RunPublisher``: every run writes new
folders and commits a marker last, so reruns replace what readers see
without deleting anything and a stopped run is never visible.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, ensure_utc
from lotwise.operators import inventory, quality
from lotwise.operators.relational import line_versions
from lotwise.plans.clearance import ORDER_COLUMNS, ClearanceRun
from lotwise.session import materialize, work_root
from lotwise.sources.line_table import CurrentLinesTable
from lotwise.sources.publish import RunPublisher, committed_run, read_published
from lotwise.sources.schemas import ORDER_LINE_COLUMNS, SOURCE_TABLES, WAREHOUSE_MAPPING
from lotwise.sources.tables import SourceTables, check_columns, csv_scan


def order_lines_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Validate every order line; publish valid rows partitioned by order day
    and the rejected rows with their reason.  Returns every row with its
    ``reject_reason``."""
    ensure_utc(spark)
    root = root or work_root(spark)
    lines = SourceTables(spark, source_dir).order_lines
    checked = quality.validate_order_lines(lines)
    pub = RunPublisher(spark, root, "order_lines_load")
    # Rebalancing gives each day few files, yet splits days of many rows.
    valid = pub.write_parquet(checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
                              .hint("rebalance", "order_day"), "valid", partition_by=["order_day"])
    rejected = pub.write_parquet(checked.filter(F.col("reject_reason").isNotNull()), "quarantine")
    pub.commit()
    columns = [*ORDER_LINE_COLUMNS, "reject_reason"]
    return (spark.read.schema(lines.schema).parquet(valid).withColumn("reject_reason", F.lit(None).cast("string"))
            .select(*columns).unionByName(spark.read.schema(checked.schema).parquet(rejected).select(*columns)))


def feed_root(spark: SparkSession, source_dir: str, root: str | None) -> str:
    """Output folder of one source folder's tables."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{(root or work_root(spark)).rstrip('/')}/feeds/{key}"


def order_lines_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the order-line change feed of ``source_dir`` into its
    current-lines table and return the table.

    Each source folder has a table of its own (under a key derived from the
    folder), so rerunning over the same feed is idempotent and two feeds
    never mix.
    """
    ensure_utc(spark)
    table = CurrentLinesTable(spark, feed_root(spark, source_dir, root))
    return table.merge(SourceTables(spark, source_dir).order_lines)


def source_snapshot_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land each source table unchanged under its declared schema and report
    rows read and rows with a NULL key, counted on the landed copies.  Nothing
    is published if a table lacks a declared column or has it in another type."""
    ensure_utc(spark)
    root = root or work_root(spark)
    t = SourceTables(spark, source_dir)
    for name in SOURCE_TABLES:
        check_columns(spark, t.path(name), name)
    pub = RunPublisher(spark, root, "source_snapshot")
    reports = []
    for name in SOURCE_TABLES:
        path = pub.write_parquet(t.table(name), name)
        reports.append(quality.load_report(name, spark.read.parquet(path)))
    pub.commit()
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality report: violations of each referential or value rule."""
    t = SourceTables(spark, source_dir)
    return quality.source_validation(t.products, t.sites, t.lot_placements, t.inventory_moves,
                                     t.stock_snapshots, t.prices, t.promotions, t.order_lines)


def read_warehouse_mapping(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse mapping in a headed CSV file; fails on values that aren't
    whole numbers and on warehouses listed twice."""
    # Writing all columns makes Spark check every value of the file.
    mapping = materialize(csv_scan(spark, path, WAREHOUSE_MAPPING))
    if mapping.filter(" or ".join(f"{c} is null" for c in mapping.columns)).take(1):
        raise ValueError(f"{path} has empty values")
    repeated = mapping.groupBy("warehouse_id").count().filter("count > 1").first()
    if repeated:
        raise ValueError(f"{path} lists warehouse {repeated['warehouse_id']} {repeated['count']} times")
    return mapping


def warehouse_mapping_import(spark: SparkSession, source_dir: str, mapping_path: str | None = None, as_of=None,
                             root: str | None = None) -> DataFrame:
    """Place the clearance pool with a supplied warehouse mapping, and show which
    warehouses it leaves out.  Without a file, the active sites are written as one."""
    ensure_utc(spark)
    t, clock = SourceTables(spark, source_dir), RunClock.of(as_of)
    if mapping_path is None:
        pub = RunPublisher(spark, root or work_root(spark), "warehouse_mapping", clock)
        mapping_path = pub.write_csv(inventory.active_sites(t.sites).select(*WAREHOUSE_MAPPING.names), "mapping", single_file=True)
        pub.commit()
    mapping = read_warehouse_mapping(spark, mapping_path).withColumn("mapped", F.lit(True))
    pool = (inventory.clearance_pool(t.lot_placements, t.products, t.sites, t.inventory_moves, clock)
            .groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("lots"), F.sum("quantity").alias("units")))
    return mapping.join(pool, "warehouse_id", "full").fillna(0, ["lots", "units"]).fillna(False, ["mapped"])


def default_backfill_instants():
    return [dt.datetime(2022, 7, d, 15, 0, 0, tzinfo=dt.timezone.utc) for d in range(21, 28)]


def _order_versions(tables: SourceTables, clocks: list[RunClock]) -> DataFrame:
    """Versions of the paid lines that matter to clearance runs at any of ``clocks``."""
    first = min(clocks, key=lambda c: c.now)
    versions = line_versions(tables.order_lines, ORDER_COLUMNS)
    recent = (F.col("order_day") >= date_lit(first.day(-4))) | (F.col("delivery_day") >= date_lit(first.day(-1)))
    return materialize(versions.filter((F.col("payment_mode") == "F") & recent))


def markdown_backfill(spark: SparkSession, source_dir: str, instants=None, root: str | None = None,
                      recompute=()) -> DataFrame:
    """Recompute the routed clearance feeds for past run instants.

    Each instant is published as its own output partition with its own
    commit marker.  Instants already committed are skipped, so a stopped
    backfill resumes where it stopped; instants listed in ``recompute`` are
    run again and replace their partition.  Every source folder has outputs of
    its own, so backfills of two folders never mix.
    """
    ensure_utc(spark)
    root = feed_root(spark, source_dir, root)
    tables = SourceTables(spark, source_dir)
    clocks = [RunClock.of(i) for i in (instants or default_backfill_instants())]
    redo = {RunClock.of(i).stamp for i in recompute}
    job = "markdown_backfill"
    todo = [c for c in clocks if c.stamp in redo or committed_run(spark, root, job, c) is None]
    lines = _order_versions(tables, todo).filter("until IS NULL") if todo else None
    for clock in todo:
        run = ClearanceRun(spark, tables, clock)
        run.current_lines = lines
        rows = run.regional_schedule()
        rows = rows.select(F.timestamp_seconds(F.lit(clock.instant.timestamp())).alias("as_of"), *rows.columns)
        pub = RunPublisher(spark, root, job, clock)
        pub.write_parquet(rows, "feeds")
        pub.commit()
    return reduce(DataFrame.unionByName, [read_published(spark, root, job, "feeds", clock) for clock in clocks])


def backfill_as_known(spark: SparkSession, source_dir: str, instants=None, root: str | None = None) -> DataFrame:
    """Past clearance runs from only the order data known at their instant
    (``known``), beside those of a backfill that also sees later orders (``all``).

    Every version of an order line holds for an interval of time, so one table of
    versions serves all instants.  Each instant's recommendations as known then
    are published.  Orders and corrections that came later don't change them.
    """
    ensure_utc(spark)
    root = feed_root(spark, source_dir, root)
    tables = SourceTables(spark, source_dir)
    clocks = [RunClock.of(i) for i in (instants or default_backfill_instants())]
    versions, parts = _order_versions(tables, clocks), []
    for clock in clocks:
        now = F.timestamp_seconds(F.lit(clock.instant.timestamp()))
        known = versions.filter((F.col("updated_at") < now) & (F.col("until").isNull() | (F.col("until") >= now)))
        shared = ClearanceRun(spark, tables, clock)
        pub = RunPublisher(spark, root, "backfill_as_known", clock)
        for basis, lines in (("all", versions.filter("until IS NULL")), ("known", known)):
            run = ClearanceRun(spark, tables, clock)
            run.pool, run.current_lines = shared.pool, lines
            review = spark.read.parquet(pub.write_parquet(run.review, f"recommendations_{basis}"))
            parts.append(review.groupBy(now.alias("as_of"), F.lit(basis).alias("basis"), "org_id").agg(
                F.count(F.lit(1)).alias("recommendations"), F.avg("discount").alias("mean_discount"),
                F.sum("qty_to_clear").alias("units_to_clear")))
        pub.commit()
    return reduce(DataFrame.unionByName, parts)
