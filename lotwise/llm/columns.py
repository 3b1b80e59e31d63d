"""Column helpers for work on whole texts with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: the space and the characters 0x09 to 0x0D.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used several times inside a lambda is otherwise evaluated
    again for every element; a lambda variable is bound to its result.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than white space, in order (null: none)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def running(numbers: Column, first: int, join: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """For each element of an integer array, those before it joined into one
    number, starting with ``first``.

    Results are built block by block, so that an array with very many elements
    isn't copied once per element.
    """
    def whole(part: Column) -> Column:
        return F.aggregate(part, F.lit(first), join)

    def within(part: Column, start: Column) -> Column:
        grown = F.aggregate(part, F.struct(start.alias("now"), F.array().cast("array<int>").alias("before")),
                            lambda a, x: F.struct(join(a["now"], x).alias("now"),
                                                  F.array_append(a["before"], a["now"]).alias("before")))
        return grown["before"]

    def blocks(n: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.greatest(F.size(n) - 1, F.lit(0)), F.lit(block)),
                            lambda i: F.slice(n, i + 1, block))
        return let(parts, lambda p: let(F.transform(p, whole), lambda of_part: F.flatten(F.transform(
            p, lambda part, k: within(part, whole(F.slice(of_part, 1, k)))))))

    return let(numbers, blocks)


def running_totals(numbers: Column) -> Column:
    """For each element of an integer array, the sum of the elements before it."""
    return running(numbers, 0, lambda a, x: a + x)
