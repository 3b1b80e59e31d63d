"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "lotwise", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC session time zone,
    and adaptive execution with partition coalescing and skew-join splitting."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    local folder; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job outputs")


def work_root(spark: SparkSession) -> str:
    """Root folder of published job outputs.

    ``lotwise.output.dir`` names it; otherwise it lies in the shared
    checkpoint folder.
    """
    configured = spark.conf.get("lotwise.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lotwise-output"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Used for a frame that several branches of a job read (the clearance
    pool, the slice of current order lines, the SKU catalog): without it
    each branch would recompute the frame's scans and shuffles.  The rows
    are written once as Parquet to a new folder in the shared checkpoint
    folder and read back, so a lost executor never forces a recompute of
    the lineage, and later reads get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/lotwise-frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Frames that only later steps of one job read: ``keep`` writes them like
    ``materialize``, and their folders are deleted when the block ends.

    Within the block Spark also deletes the shuffle files of each query that
    has ended, instead of when the driver next collects its garbage.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: list[str] = []

    def __enter__(self) -> Scratch:
        self.before = self.spark.conf.get(self.CLEANUP, None)
        self.spark.conf.set(self.CLEANUP, "true")
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{checkpoint_dir(self.spark).rstrip('/')}/lotwise-frames/{uuid.uuid4().hex}"
        self.made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error: object) -> None:
        if self.before is None:
            self.spark.conf.unset(self.CLEANUP)
        else:
            self.spark.conf.set(self.CLEANUP, self.before)
        jvm = self.spark.sparkContext._jvm
        for path in self.made:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
