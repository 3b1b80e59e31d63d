"""Assignment of rows to training shards by jump consistent hashing.

A key alone decides the shard, without a table of ring positions.  When
shards are appended, a key either stays or moves into a new shard, so
growing from ``n`` to ``n + 1`` shards moves about one row in ``n + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps drawn for a key at most.  A key makes about ln(shards) of them, so
#: even billions of shards need no more; fewer shards need one each at most.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards - 1``) of ``key`` by jump consistent hashing.

    The key's own sequence of random draws sends it from shard to shard,
    always upwards; it stays at the last stop below ``shards``.  The sequence
    doesn't depend on ``shards``, so appending shards only adds stops.  A null
    key has a sequence of its own like any other value.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(2.0 ** 31)
        onward = F.floor((at["next"] + 1) / draw).cast("long")
        return F.when(at["next"] < shards,
                      F.struct(at["next"].alias("shard"), onward.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int, slices: int = 256) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Every shard is
    numbered in ``slices`` parts, whose counts give each part its first slot,
    so no task orders a whole shard.  ``grown_shard`` is the row's shard with
    one more shard.

    Rows with equal keys share a shard and get slots of their own; rows with a
    null key count as rows with equal keys.  Columns of ``rows`` named like
    the new ones are replaced.
    """
    new = ("shard", "slot", "grown_shard")
    kept = [c for c in rows.columns if c.lower() not in new]
    at = F.col(key)
    part = F.pmod(F.xxhash64(at, F.lit("slot")), F.lit(slices)).cast("int")
    dealt = rows.select(F.struct(*kept).alias("row"), jump_shard(at, shards).alias("shard"),
                        jump_shard(at, shards + 1).alias("grown_shard"), part.alias("part"),
                        F.xxhash64(*kept).alias("order"))

    counts = (rows.select(jump_shard(at, shards).alias("shard"), part.alias("part"))
              .groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    within = Window.partitionBy("shard", "part").orderBy(F.col(f"row.{key}"), "order")
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1)
    return (numbered.join(firsts, ["shard", "part"])
            .select("row.*", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write assigned rows as one Parquet folder per shard, large shards in several files."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
