"""The current-lines table: the newest version of every order line.

The table is split into parts by a hash of the line id.  A merge rewrites only
the parts that its rows fall into, as new folders, and then commits one marker
row that names the folder of every part.  Readers follow the newest marker, so
a merge that was stopped midway is never seen, and nothing is deleted.

Each merge also writes by how much it changed the paid units of every SKU, org
and order day.  The sum of these changes is the table of daily paid units.

A table takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.operators.relational import current_lines
from lotwise.sources.schemas import ORDER_LINE_COLUMNS, SCHEMAS

VERSION_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("folder", T.StringType()),
    T.StructField("batch_id", T.LongType()), T.StructField("n_parts", T.IntegerType()),
    T.StructField("parts", T.MapType(T.IntegerType(), T.StringType())),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("sku", T.LongType()), T.StructField("org_id", T.IntegerType()),
    T.StructField("order_day", T.DateType()), T.StructField("units", T.LongType()),
    T.StructField("lines", T.LongType()), T.StructField("folder", T.StringType()),
])
DAY_KEY = ("sku", "org_id", "order_day")


def paid_units(lines: DataFrame) -> DataFrame:
    """Paid units and lines per SKU, org and order day."""
    return (lines.filter(F.col("payment_mode") == "F").groupBy(*DAY_KEY)
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))


class CurrentLinesTable:
    """The table under ``root``.  ``n_parts`` counts when the table is made."""

    def __init__(self, spark: SparkSession, root: str, n_parts: int = 32):
        self.spark, self.n_parts = spark, n_parts
        self.base = f"{root.rstrip('/')}/current_lines"

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.base}/versions/*")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def _latest(self) -> T.Row | None:
        versions = self._versions()
        return None if versions is None else versions.orderBy(F.desc("version")).first()

    def _read_parts(self, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.base}/lines/{folder}/part={part}" for part, folder in sorted(folders.items())]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS["order_lines"])
        return self.spark.read.schema(SCHEMAS["order_lines"]).parquet(*paths)

    def read(self) -> DataFrame:
        """One row per line id; no rows before the first merge."""
        latest = self._latest()
        return self._read_parts(latest["parts"] if latest else {})

    def merge(self, incoming: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge versions of lines into the table and return it.

        The greater ``updated_at`` wins and copies collapse, so batches may come
        in any split and order, and more than once.  A ``batch_id`` that was
        merged before is skipped.
        """
        latest = self._latest()
        if latest and batch_id is not None and self._versions().filter(F.col("batch_id") == batch_id).take(1):
            return self._read_parts(latest["parts"])
        n_parts, folders = (latest["n_parts"], dict(latest["parts"])) if latest else (self.n_parts, {})
        part = F.pmod(F.hash("line_id"), F.lit(n_parts)).alias("part")
        batch = incoming.select(*ORDER_LINE_COLUMNS)
        touched = [row["part"] for row in batch.select(part).distinct().collect()]
        before = self._read_parts({p: folders[p] for p in touched if p in folders})

        version = latest["version"] + 1 if latest else 0
        folder = f"{version:09d}-{uuid.uuid4().hex[:8]}"
        merged = current_lines(before.unionByName(batch), columns=ORDER_LINE_COLUMNS)
        (merged.select("*", part).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.base}/lines/{folder}"))
        written = dict.fromkeys(touched, folder)

        # Lines of these parts that the batch leaves as they were cancel out.
        gone, come = paid_units(before), paid_units(self._read_parts(written))
        changes = (come.unionByName(gone.select(*DAY_KEY, (-F.col("units")).alias("units"), (-F.col("lines")).alias("lines")))
                   .groupBy(*DAY_KEY).agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"))
                   .filter("units <> 0 or lines <> 0"))
        changes.write.parquet(f"{self.base}/changes/folder={folder}")

        folders.update(written)
        marker = self.spark.createDataFrame([(version, folder, batch_id, n_parts, folders)], VERSION_SCHEMA)
        marker.coalesce(1).write.parquet(f"{self.base}/versions/{folder}")
        return self._read_parts(folders)

    def daily_units(self) -> DataFrame:
        """Paid units and lines of the current lines per SKU, org and order day."""
        versions = self._versions()
        if versions is None:
            return self.spark.createDataFrame([], CHANGE_SCHEMA).drop("folder")
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.base}/changes")
        return (changes.join(versions.select("folder"), "folder", "left_semi").groupBy(*DAY_KEY)
                .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines")).filter("lines > 0"))
