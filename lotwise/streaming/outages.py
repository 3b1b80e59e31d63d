"""Shelf outages and what they cost, kept up to date while snapshots and orders stream in.

Two streams keep what has arrived: the order lines in their current versions, and
all availability snapshots.  Outages are derived from both, so a snapshot or a
correction that comes late changes the outages it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions import ensure_utc
from lotwise.operators.outcomes import outage_losses, shelf_outages
from lotwise.sources.schemas import SCHEMAS
from lotwise.streaming.order_lines import follow_order_lines, stream_folder


def follow_availability(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Take up the snapshot files that match ``source`` and are new since the last call; return all snapshots."""
    ensure_utc(spark)
    folder, schema = stream_folder(spark, source, root), SCHEMAS["availability_log"]
    (spark.readStream.schema(schema).parquet(source).writeStream.format("parquet")
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start(f"{folder}/snapshots").awaitTermination())
    return spark.read.schema(schema).parquet(f"{folder}/snapshots")


def outage_losses_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Each shelf outage with the units sold before and during it and those it cost."""
    folder = source_dir.rstrip("/")
    log = follow_availability(spark, f"{folder}/availability_log*.parquet", root)
    lines = follow_order_lines(spark, f"{folder}/order_lines*.parquet", root).read()
    return outage_losses(shelf_outages(log), lines.filter("payment_mode = 'F'"))
