"""Generic relational steps used by the domain operators.

These are compositions of built-in DataFrame operations chosen to behave
well when one key holds a large share of the rows:

* ``current_lines`` picks the current order-line versions with a hash
  aggregate of the narrow (line_id, updated_at) pairs and a join back,
  restricted to the slice of versions the caller needs.
* ``running_sum`` computes an ordered running total in two levels so that
  a hot group is split by its first ordering key.
* ``as_of_join`` finds what was in force at each row's time, in slices of time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deal(df: DataFrame, *key: str) -> DataFrame:
    """``df`` dealt by ``key`` over all of the session's shuffle partitions.

    Left to itself, adaptive execution would merge these until there is one for
    each core, and a task would have to hold its whole share of the rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def current_lines(lines: DataFrame, keep: Column | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each order line (greatest ``updated_at`` per
    ``line_id``), restricted to current versions satisfying ``keep``.

    The newest ``updated_at`` is a hash aggregate of the narrow (line_id,
    updated_at) pairs, of which lines without a version satisfying ``keep``
    are dropped; none of those can appear.  Only the versions that satisfy
    ``keep`` are then joined to it on ``line_id`` (the aggregate is already
    partitioned that way) and kept when they are the newest.  A line whose
    newest version fails ``keep`` (for example a correction to another payment
    mode) therefore drops, as it should.  Copies of one version collapse in a
    final ``distinct``.
    """
    cols = list(columns) if columns is not None else list(lines.columns)
    for needed in ("line_id", "updated_at"):
        if needed not in cols:
            cols.append(needed)
    rows = (lines if keep is None else lines.filter(keep)).select(*cols)
    newest = lines.groupBy("line_id").agg(F.max("updated_at").alias("_newest"), F.bool_or(F.lit(True) if keep is None else keep).alias("_kept"))
    # Judged by its compressed files, the aggregate looks small enough to broadcast.
    return (deal(rows, "line_id").join(newest.filter("_kept").hint("merge"), "line_id")
            # None is later than the newest.  An equality would join the join's keys and have both sides dealt anew.
            .filter(F.col("updated_at") >= F.col("_newest"))
            .select(*cols)
            .distinct())


def line_versions(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every version of each order line with the time ``until`` which it was the
    newest (null: it still is).  It was so from its ``updated_at`` on."""
    following = Window.partitionBy("line_id").orderBy("updated_at")
    cols = ["line_id", "updated_at", *[c for c in columns if c not in ("line_id", "updated_at")]]
    return lines.select(*cols).dropDuplicates(["line_id", "updated_at"]).withColumn("until", F.lead("updated_at").over(following))


def latest_per_group(df: DataFrame, key: Sequence[str], order: str, value: str) -> DataFrame:
    """Per ``key``, the ``value`` at the greatest ``order``; where several rows
    share it, their greatest value (null only if all are).

    Both steps keep plain numbers or dates, so they are hash aggregates; the
    maximum of a struct would sort all rows.
    """
    best = df.groupBy(*key, order).agg(F.max(value).alias(value))
    # A missing order is lowest: it counts only where a key has no other.
    return best.groupBy(*key).agg(F.when(F.max(order).isNull(), F.max(value)).otherwise(F.max_by(value, order)).alias(value))


def running_sum(df: DataFrame, group: Sequence[str], split: str, order: Sequence[str],
                value: str | Column, out: str) -> DataFrame:
    """Running total of ``value`` per ``group`` in (``split``, ``order``...) order.

    Computed in two levels so that no group is sorted in one task:

    1. a running total inside each (group, split) slice;
    2. the totals of the slices, one row per (group, split), accumulated in
       ``split`` order and added back as the slice's offset.

    The ordering must be total within a group.  Rows with a NULL group key
    form their own singleton groups (their total is their own value).
    ``order`` entries are sorted ascending with NULLs first.
    """
    group = list(group)
    val = F.col(value) if isinstance(value, str) else value
    any_null = F.lit(False)
    for k in group:
        any_null = any_null | F.col(k).isNull()
    # Rows of a NULL group are singletons: spread them by a hash of their
    # ordering columns instead of gathering them in one window partition.
    salt = F.when(any_null, F.xxhash64(F.col(split), *[F.col(c) for c in order])).otherwise(F.lit(0))
    base = df.withColumn("_val", val).withColumn("_salt", salt)
    part = group + ["_salt"]
    slice_keys = part + [split]
    inner = Window.partitionBy(*slice_keys).orderBy(*[F.col(c).asc_nulls_first() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = base.withColumn("_inner", F.sum("_val").over(inner))

    totals = base.groupBy(*slice_keys).agg(F.sum("_val").alias("_slice"))
    outer = Window.partitionBy(*part).orderBy(F.col(split).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_slice").over(outer), F.lit(0)))
    offsets = offsets.drop("_slice")

    cond = [base[k].eqNullSafe(offsets[k]) for k in slice_keys]
    joined = base.join(offsets, cond, "left").select(base["*"], offsets["_offset"])
    total = F.when(any_null, F.col("_val")).otherwise(F.col("_inner") + F.col("_offset"))
    return joined.withColumn(out, total).drop("_val", "_salt", "_inner", "_offset")


def as_of_join(rows: DataFrame, history: DataFrame, key: Sequence[str], at: str, since: str,
               value: Sequence[str], slice_of: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with the ``value`` columns that were in force at time ``at``.

    They come from the row of ``history`` with the same ``key`` and the greatest
    ``since`` that is not later; there may be one per key and time.  Rows before
    their key's history, or with a null in the key, get nulls.

    Both sides are merged in order of time, so no row meets more than one row of
    history.  ``slice_of`` cuts time into slices, which are ordered apart; each
    starts with the last values of the slices before it, one row per key and
    slice.  So a hot key is shared by as many tasks as it has slices.
    """
    key, whole = list(key), F.struct(*rows.columns)
    has_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in key])
    asked = rows.select(*key, F.col(at).alias("_at"), whole.alias("_row"))
    known = history.filter(has_key).select(*key, F.col(since).alias("_at"), F.struct(*value).alias("_value"))
    both = (asked.filter(has_key).unionByName(known, allowMissingColumns=True)
            .withColumn("_slice", slice_of(F.col("_at"))))
    # At one time the history comes first, as it holds from then on.
    so_far = Window.partitionBy(*key, "_slice").orderBy("_at", F.col("_row").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*key, "_slice").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_last"))
               .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last"))
    found = (both.withColumn("_found", F.last("_value", ignorenulls=True).over(so_far)).filter(F.col("_row").isNotNull())
             .join(carried, [*key, "_slice"]).select("_row", F.coalesce("_found", "_before").alias("_found")))
    keyless = asked.filter(~has_key).select("_row", F.lit(None).cast(found.schema["_found"].dataType).alias("_found"))
    return found.union(keyless).select("_row.*", *[F.col(f"_found.{c}").alias(c) for c in value])
