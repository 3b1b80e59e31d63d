"""Mixing of sources to target weights by capped water-filling.

Each source is to give words in proportion to its weight, yet none may be
repeated more than a few times.  Sources whose share exceeds that limit stop
there, and what they leave is shared by the others, until none is above.  A
source that gives 1.3 times its words repeats every document once and three
tenths of them, by words, once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import materialize

#: A document with more than this share of its source's words is settled by itself.
LONG = 1 / 1000


def fill_targets(sources: DataFrame, share: float = 1.0, max_epochs: float = 2.0) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the ``target`` of each.

    The targets add up to ``share`` times all sizes, or to less if every source
    reaches ``max_epochs`` times its size.  The level is the target per unit of
    weight; it rises with each round, as full sources leave their excess.
    """
    wanted, limit = F.col("weight"), F.col("source_size") * max_epochs
    budget, level, full = None, 0.0, -1
    while True:
        is_full = wanted * level >= limit
        now = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(is_full, limit)).alias("held"),
            F.sum(F.when(~is_full, wanted)).alias("open"), F.count_if(is_full).alias("full")).first()
        budget = (now["all"] or 0) * share
        if now["full"] == full or not now["open"]:
            break
        level, full = (budget - (now["held"] or 0.0)) / now["open"], now["full"]
    return sources.withColumn("target", F.least(wanted * level, limit) if now["open"] else F.when(wanted > 0, limit).otherwise(0.0))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has a ``weight`` per ``source``; sources without one aren't
    taken.  Returns per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (both of its source) and ``repetitions``.

    The documents that are repeated once more come in the order of a seeded
    hash, so a rerun takes the same ones.  A few long documents could miss a
    target by far.  So these are settled first, from the longest on: each is
    taken if that brings the source nearer to its target.  A null
    source is a source like others, a null size counts as 0, and rows with equal
    ids are documents of their own.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sized = materialize(sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")))
    named = weights.select(F.col("source").alias("of"), "weight")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = materialize(totals.join(named, totals["source"].eqNullSafe(named["of"]), "left")
                         .select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")))
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = materialize(fill_targets(totals, share, max_epochs)
                       .select(F.col("source").alias("of"), "source_size", "target", F.floor(epochs).alias("whole"),
                               (epochs - F.floor(epochs)).alias("part")))

    rows = sized.join(plan, sized["source"].eqNullSafe(plan["of"])).drop("of")
    is_long = F.col("size") > F.col("source_size") * LONG
    long = _draw_long(rows.filter(is_long))
    # The short documents make up for what the long ones took too much or too little.
    owed = (plan.join(long.groupBy("source").agg((F.sum(F.col("size") * F.col("part")) - F.sum(F.col("size") * F.col("more")))
                                                 .alias("owed")), F.col("of").eqNullSafe(F.col("source")), "left")
            .select("of", F.coalesce("owed", F.lit(0.0)).alias("owed")))
    taken = long.unionByName(_draw_short(rows.filter(~is_long), owed))
    return taken.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("whole") + F.col("more")).cast("int").alias("repetitions"))


def _draw_long(rows: DataFrame) -> DataFrame:
    """``rows`` with ``more``, 1 if the document is repeated once more.  A source
    has fewer than 1/``LONG`` of these documents."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), "draw", "doc_id", "size")))

    def choose(at: Column, doc: Column) -> Column:
        lacking = at["lacking"] + doc["size"] * F.col("part")
        more = (2 * lacking > doc["size"]).cast("int")
        return F.struct((lacking - more * doc["size"]).alias("lacking"), F.array_append(at["more"], more).alias("more"))

    start = F.struct(F.lit(0.0).alias("lacking"), F.array().cast("array<int>").alias("more"))
    of_source = ["source", "source_size", "target", "whole", "part"]
    chosen = rows.groupBy(*of_source).agg(ordered.alias("docs")).withColumn("more", F.aggregate("docs", start, choose)["more"])
    return (chosen.select(*of_source, F.explode(F.arrays_zip("docs", "more")).alias("d"))
            .select("d.docs.doc_id", "d.docs.size", "d.docs.draw", *of_source, "d.more"))


def _draw_short(rows: DataFrame, owed: DataFrame) -> DataFrame:
    """``rows`` with ``more``: 1 for the first documents by ``draw`` that hold the
    words their source still lacks.

    The hash cuts every source into 4,096 slices.  Sums of the slices tell which
    are taken whole; only the one slice where the words run out is ordered.
    """
    rows = rows.withColumn("slice", F.shiftrightunsigned("draw", 52))
    slices = rows.groupBy("source", "slice", "part").agg(F.sum("size").alias("words"))
    every, before = Window.partitionBy("source"), Window.partitionBy("source").orderBy("slice")
    slices = (slices.join(owed, slices["source"].eqNullSafe(owed["of"]))
              .withColumn("quota", F.sum("words").over(every) * F.col("part") + F.col("owed"))
              .withColumn("first", F.sum("words").over(before) - F.col("words"))
              .select(F.col("source").alias("of"), F.col("slice").alias("at"), (F.col("quota") - F.col("first")).alias("room"),
                      F.when(F.col("first") + F.col("words") <= F.col("quota"), 1)
                      .when(F.col("first") >= F.col("quota"), 0).alias("more")))
    placed = rows.join(slices, rows["source"].eqNullSafe(slices["of"]) & (rows["slice"] == slices["at"])).drop("of", "at", "slice")
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    split = placed.filter("more IS NULL").withColumn("more", (so_far - F.col("size") / 2 <= F.col("room")).cast("int"))
    return placed.filter("more IS NOT NULL").unionByName(split).drop("room")
