"""Conversations rebuilt from the quotations in their messages.

Lines that start with ``>`` quote another message, one level for each sign.
Quoted lines and passages are normalised and hashed, and each is traced to the
last message before that wrote it, which shows what each message answers.  The
quotations are then left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import materialize

QUOTED = r"^((?:[ \t]*>)+)[ \t]?"


def _lines(text: Column) -> Column:
    """Lines as (level, body)."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, QUOTED, 1), r"[ \t]", "")).alias("level"),
        F.regexp_replace(x, QUOTED, "").alias("body")))


def _passages(lines: Column, level: Column) -> Column:
    """Lines of a level, joined as long as no line of a lower level is between them."""
    marked = F.transform(F.filter(lines, lambda x: x["level"] <= level),
                         lambda x: F.when(x["level"] == level, x["body"]).otherwise(""))
    return F.split(F.regexp_replace(F.array_join(marked, "\n"), r"^\n+|\n+$", ""), r"\n{2,}")


def _hashes(passage: Column) -> Column:
    """Hashes of a passage, its lines and its pairs of neighbouring lines, with
    their weight: short lines recur, but seldom next to the same others."""
    lines = F.split(passage, "\n")
    return F.concat(
        F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.lit(1).alias("weight"))),
        F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda x, y: F.struct(F.xxhash64(x, y).alias("hash"), F.lit(1).alias("weight"))),
        F.array(F.struct(F.xxhash64(passage).alias("hash"), F.size(lines).alias("weight"))))


def link_quotations(messages: DataFrame, scope: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """One row per message with what it answers and its text without quotations.

    ``scope`` names the mailbox or channel that quotations stay within and
    ``order`` numbers its messages in the order sent.  Returns ``scope``,
    ``message``, ``parent`` (the earlier message that most of what is quoted at
    the first level is traced to, the latest of equals; where that level leads
    to none, the next one that does counts; null without one),
    ``thread`` (the first message of its chain), ``depth`` (answers since
    then, so that ordering by it puts every message after what it answers) and
    ``text``.  Messages with a null scope or number are kept but not linked;
    equal numbers in a scope count as one message.
    """
    rows = messages.select(F.col(scope).alias("scope"), F.col(order).alias("message"), _lines(F.col(text)).alias("lines"))
    plain = F.transform("lines", lambda x: F.struct(
        x["level"].alias("level"), F.lower(F.trim(F.regexp_replace(x["body"], r"\s+", " "))).alias("body")))
    hashed = (rows.dropna(subset=["scope", "message"]).select("scope", "message", F.filter(plain, lambda x: x["body"] != "").alias("lines"))
              .select("scope", "message", "lines", F.explode(F.array_distinct("lines.level")).alias("level"))
              .select("scope", "message", "level", F.explode(_passages(F.col("lines"), F.col("level"))).alias("passage"))
              .select("scope", "message", "level", F.inline(_hashes(F.col("passage"))))
              .groupBy("scope", "message", "level", "hash").agg(F.max("weight").alias("weight")))
    # What a message quotes comes before what it writes, so that it never answers itself.
    so_far = Window.partitionBy("scope", "hash").orderBy("message", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    writer = F.last(F.when(F.col("level") == 0, F.col("message")), ignorenulls=True).over(so_far)
    votes = (hashed.withColumn("parent", writer).filter("level > 0 AND parent IS NOT NULL")
             .groupBy("scope", "message", "level", "parent").agg(F.sum("weight").alias("n")))
    parents = votes.groupBy("scope", "message").agg(F.max(F.struct(-F.col("level"), "n", "parent"))["parent"].alias("parent"))

    # Every step doubles how far back a message's known ancestor lies.
    known = materialize(parents.select("scope", "message", "parent", F.col("parent").alias("thread"), F.lit(1).alias("depth")))
    while True:
        back = known.select("scope", F.col("message").alias("thread"), F.col("thread").alias("further"), F.col("depth").alias("more"))
        joined = materialize(known.join(back, ["scope", "thread"], "left").select(
            "scope", "message", "parent", F.coalesce("further", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("further").isNotNull().alias("moved")))
        known = joined.drop("moved")
        if joined.filter("moved").isEmpty():
            break
    own = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["body"]), "\n"))
    return (rows.join(known, ["scope", "message"], "left")
            .select("scope", "message", "parent", F.coalesce("thread", "message").alias("thread"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), own.alias("text")))
