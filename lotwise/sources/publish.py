"""Publishing job outputs so that a stopped run shows nothing partial.

Each run writes every output into a folder of its own,
``<root>/<job>/<output>/as_of=<instant>/run=<run id>``, which Spark's commit
protocol makes appear whole or not at all.  When every output is written,
the run writes one marker row to ``<root>/<job>/_runs/as_of=<instant>/``.
Readers go through the marker: the published outputs of an instant are
those of its latest committed run.  A rerun therefore replaces what readers
see in one step, and a run stopped midway is never seen.  Nothing is ever
deleted; older run folders can be expired by a retention job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.config import RunClock

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("as_of", T.TimestampType()),
    T.StructField("outputs", T.ArrayType(T.StringType())), T.StructField("committed_at", T.TimestampType()),
])


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class RunPublisher:
    """Writes the outputs of one run of ``job`` for one run instant."""

    def __init__(self, spark: SparkSession, root: str, job: str, clock: RunClock | None = None,
                 run_id: str | None = None):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{job}"
        self.clock = clock or RunClock.of(None)
        self.run_id = run_id or new_run_id()
        self.outputs: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.base}/{name}/as_of={self.clock.stamp}/run={self.run_id}"

    def write_parquet(self, df: DataFrame, name: str, partition_by=None) -> str:
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.outputs.append(name)
        return path

    def write_csv(self, df: DataFrame, name: str, partition_by=None, single_file: bool = False) -> str:
        """Headed CSV.  ``single_file`` gathers the rows into one file (for
        small upload feeds); ``partition_by`` writes one folder per value."""
        path = self.path(name)
        out = df.coalesce(1) if single_file else df
        writer = out.write.mode("errorifexists").option("header", True)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.csv(path)
        self.outputs.append(name)
        return path

    def commit(self) -> None:
        row = [(self.run_id, self.clock.instant, list(self.outputs), dt.datetime.now(dt.timezone.utc))]
        marker = self.spark.createDataFrame(row, RUN_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.base}/_runs/as_of={self.clock.stamp}/run={self.run_id}")


def committed_run(spark: SparkSession, root: str, job: str, as_of, output: str | None = None) -> str | None:
    """Run id of the latest committed run of ``job`` for ``as_of``, if any;
    with ``output``, of the latest one that wrote it."""
    clock = RunClock.of(as_of)
    path = f"{root.rstrip('/')}/{job}/_runs/as_of={clock.stamp}"
    try:
        runs = spark.read.schema(RUN_SCHEMA).parquet(path)
        if output is not None:
            runs = runs.filter(F.array_contains("outputs", output))
        latest = runs.agg(F.max("run_id")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return latest


def read_published(spark: SparkSession, root: str, job: str, name: str, as_of,
                   fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The published output ``name`` of ``job`` for ``as_of``, from the latest
    committed run that wrote it."""
    run = committed_run(spark, root, job, as_of, name)
    if run is None:
        return None
    clock = RunClock.of(as_of)
    path = f"{root.rstrip('/')}/{job}/{name}/as_of={clock.stamp}/run={run}"
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)
