"""Structured Streaming over the order-line change feed.

``follow_order_lines`` merges every micro-batch into a current-lines table and
updates the paid units per SKU, org and order day with it.  The stream's
checkpoint keeps its progress, and the table remembers which batches it holds:
a batch that Spark repeats after a stop is merged once.  Which version of a line
counts depends on its version time alone, never on when or in which order the
versions arrived.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import RunClock
from lotwise.functions import date_lit, ensure_utc
from lotwise.session import work_root
from lotwise.sources.line_table import CurrentLinesTable
from lotwise.sources.schemas import SCHEMAS


def stream_folder(spark: SparkSession, source: str, root: str | None = None) -> str:
    """Folder of the stream over ``source``, with its checkpoint and table."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{root or work_root(spark)}/streams/order_lines/{key}"


def follow_order_lines(spark: SparkSession, source: str, root: str | None = None,
                       files_per_batch: int | None = None, every: str | None = None) -> CurrentLinesTable:
    """Start or resume the stream over the files that match ``source``.

    It takes all files there are and ends, or, with ``every`` (such as "5
    minutes"), goes on in the background.  ``files_per_batch`` limits a
    micro-batch.
    """
    ensure_utc(spark)
    folder = stream_folder(spark, source, root)
    reader = spark.readStream.schema(SCHEMAS["order_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        CurrentLinesTable(batch.sparkSession, folder).merge(batch, batch_id)

    writer = reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
    if every:
        writer.trigger(processingTime=every).start()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()
    return CurrentLinesTable(spark, folder)


def velocity_table(daily: DataFrame, clock: RunClock, short_days: int = 2, long_days: int = 4) -> DataFrame:
    """Two- and four-day paid units and selling days per (sku, org) from the
    daily units table; pairs without a sale in the short window drop."""
    rows = daily.filter(F.col("order_day").between(date_lit(clock.day(-long_days)), date_lit(clock.day(-1))))
    short = F.col("order_day") >= date_lit(clock.day(-short_days))
    return (rows.groupBy("sku", "org_id")
            .agg(F.sum(F.when(short, F.col("units"))).alias("units_2d"),
                 F.count(F.when(short, F.lit(1))).alias("days_2d"),
                 F.sum("units").alias("units_4d"), F.count(F.lit(1)).alias("days_4d"))
            .filter(F.col("days_2d") > 0))


# -- query entry points ---------------------------------------------------

def _source(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/order_lines*.parquet"


def order_lines_stream_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the order-line files into the current-lines table; return it."""
    return follow_order_lines(spark, _source(source_dir), root).read()


def daily_units_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Paid units per SKU, org and order day kept up to date by the stream."""
    return follow_order_lines(spark, _source(source_dir), root).daily_units()


def sales_velocity_stream(spark: SparkSession, source_dir: str, as_of=None,
                          root: str | None = None) -> DataFrame:
    """Two- and four-day paid velocity per SKU and org kept up to date by the stream."""
    return velocity_table(follow_order_lines(spark, _source(source_dir), root).daily_units(), RunClock.of(as_of))
