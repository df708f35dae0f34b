"""Exact decimal arithmetic for consumption figures.

Readings are ``decimal(10,2)``.  Means are reported rounded half up, computed
from the exact sum and count in integer units so there is no intermediate
rounding (Spark's ``round(avg(x), 2)`` rounds twice and can be 0.01 off).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_half_up(total: Column | str, count: Column | str, scale: int = 2,
                 precision: int = 14) -> Column:
    """Exact ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is a decimal with at most two places.  Null when ``count`` is 0
    or null.  The quotient is formed as ``(2*|T|*10^s + n) div (2n)``.
    """
    t = _col(total)
    n = _col(count)
    factor = 10 ** scale
    units = (F.abs(t) * F.lit(2 * factor)).cast("decimal(38,0)")
    q = F.call_function("div", units + n, n * 2)
    signed = F.when(t < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal({precision},{scale})")
    return F.when(n > 0, value)


def mean2(total: Column | str, count: Column | str) -> Column:
    """Mean rounded half up to 2 places, as ``decimal(14,2)``."""
    return mean_half_up(total, count, 2, 14)


def mean6(total: Column | str, count: Column | str) -> Column:
    """Unrounded mean as ``decimal(14,6)`` (half up at the sixth place)."""
    return mean_half_up(total, count, 6, 14)


def plain_number(c: Column | str) -> Column:
    """A decimal as text without trailing zeros or a trailing point: 2370.10 -> 2370.1."""
    text = _col(c).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
    return F.when(F.instr(text, ".") > 0, trimmed).otherwise(text)


def plain_double(c: Column | str) -> Column:
    """A double as text without exponent or trailing zeros, to twelve places."""
    value = _col(c).cast("decimal(38,12)")
    return F.when(value == 0, F.lit("0")).otherwise(plain_number(value))
