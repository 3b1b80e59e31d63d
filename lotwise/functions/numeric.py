"""Numeric Column helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Division never raises and never yields NaN or infinity: a zero or
missing divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def round_half_even(c, scale: int = 0) -> Column:
    """Round a double half to even at ``scale`` decimals, as NumPy does.

    ``rint(x * 10^s) / 10^s`` agrees with ``numpy.round`` on doubles, where
    ``bround`` (decimal based) does not.
    """
    c = col(c)
    if scale == 0:
        return F.rint(c)
    factor = float(10 ** scale)
    return F.rint(c * factor) / factor


def round2(c) -> Column:
    """Half-to-even rounding at two decimals."""
    return round_half_even(c, 2)


def safe_divide(a, b) -> Column:
    """``a / b`` as a double; NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def higher_or_first(a, b) -> Column:
    """``b`` when it is greater than ``a``, else ``a``.

    Unlike ``greatest`` it does not skip NULLs: a NULL ``a`` gives NULL and a
    NULL ``b`` gives ``a``.
    """
    a, b = col(a), col(b)
    return F.when(b > a, b).otherwise(a)


def cap(c, limit) -> Column:
    """Upper clamp that keeps NULL."""
    c = col(c)
    return F.when(c > lit(limit), lit(limit)).otherwise(c)


def snap_down(c, step: float) -> Column:
    """Largest multiple of ``step`` at or below ``c``, as a double."""
    return F.lit(float(step)) * F.floor(col(c) / F.lit(float(step))).cast("double")


def snap_nearest(c, step: float) -> Column:
    """Nearest multiple of ``step``, ties to the even multiple."""
    return F.lit(float(step)) * F.rint(col(c) / F.lit(float(step)))


def gross_margin_pct(cost, base_price) -> Column:
    """Margin in whole percent: ``round2(1 - cost / base_price) * 100``.

    Evaluated in this order in double precision and not tidied afterwards.
    NULL when the cost is missing or the base price is zero.
    """
    return round2(F.lit(1.0) - safe_divide(cost, base_price)) * F.lit(100.0)


def margin_decay_discount(gm, ratio) -> Column:
    """Discount that shrinks a margin ``gm`` to ``gm * ratio``.

    ``(gm - gm * r) / (100 - gm * r) * 100``; NULL when the divisor is zero.
    """
    gm, ratio = col(gm), col(ratio)
    return safe_divide(gm - gm * ratio, F.lit(100.0) - gm * ratio) * F.lit(100.0)


def concat_strict(*parts) -> Column:
    """Concatenate text; NULL when any part is NULL (unlike concat_ws)."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def id_label(ident, name) -> Column:
    """``'<id> - <name>'``, NULL when either part is NULL."""
    return concat_strict(col(ident).cast("string"), " - ", col(name))


def code_label(code, label) -> Column:
    """``'<code>-<label>'``, NULL when either part is NULL."""
    return concat_strict(col(code), "-", col(label))


def as_int(c) -> Column:
    """Text code read as a whole number; NULL when it is not one."""
    return col(c).try_cast("int")
