"""Readers for the source tables.

``SourceTables`` reads each table of a folder (one Parquet dataset per table)
under its declared schema.  Reads are lazy: Catalyst prunes the columns and
pushes the filters of whatever plan uses them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotwise.sources.schemas import SCHEMAS


class SourceTables:
    """Lazy, schema-checked access to the tables of one source folder.

    ``layout`` maps a table name to its path when it does not follow the
    ``<source_dir>/<name>.parquet`` convention; ``overrides`` supplies ready
    DataFrames instead (for example a maintained current-lines table).
    """

    def __init__(self, spark: SparkSession, source_dir: str, layout: dict | None = None,
                 overrides: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.layout = dict(layout or {})
        self.overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.layout.get(name, f"{self.source_dir}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Raise unless the files at ``path`` hold every declared column of table
    ``name`` in its declared type.  Timestamps may come with or without a zone."""
    found = {f.name: f.dataType.simpleString().removesuffix("_ntz") for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} ({f.dataType.simpleString()}, found {found.get(f.name, 'none')})"
             for f in SCHEMAS[name] if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"table {name} does not have its declared columns: {', '.join(wrong)}")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV under declared types; a value of another type or a missing
    column fails the read.  Columns may come in any order, and others are left out."""
    found = spark.read.option("header", True).csv(path).columns
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    declared = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in found])
    return (spark.read.schema(declared).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", False).csv(path).select(*schema.names))


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table of an operational database through Spark's JDBC source.

    Give ``partition_column`` with bounds to split the read into parallel
    range queries; filters and column pruning are pushed into the SQL.
    Credentials come from the caller's ``properties``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()
