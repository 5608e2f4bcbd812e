"""Arithmetic on arrival measures, written as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arribo.schema import INT_MAX, INT_MIN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leap_year(year) -> Column:
    """Gregorian leap-year flag: divisible by 4 and not by 100, or by 400."""
    y = _col(year)
    return ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))


def wide_sum(a, b) -> Column:
    """``a + b`` computed in 64 bits, so two 32-bit measures never overflow."""
    return _col(a).cast("long") + _col(b).cast("long")


def int_sum_or_null(a, b) -> Column:
    """``a + b`` as a 32-bit integer, or null when the sum leaves that range."""
    s = wide_sum(a, b)
    return F.when((s >= INT_MIN) & (s <= INT_MAX), s.cast("int"))


def int_div(a, b) -> Column:
    """Exact integer division ``a div b`` (truncating), as in Spark SQL."""
    return F.call_function("div", _col(a), _col(b))


def rounded_mean(total, count) -> Column:
    """Mean ``total / count`` rounded to the nearest integer, halves up.

    Exact integer arithmetic: the floor quotient plus one when twice the
    remainder reaches the count, so 2.5 gives 3 and 2.4 gives 2.  No double or
    decimal is involved, which keeps large sums exact.  Null when the count is
    zero or null.
    """
    t = _col(total).cast("long")
    c = _col(count).cast("long")
    r = F.pmod(t, c)
    q = int_div(t - r, c)
    return F.when(c > 0, (q + F.when(2 * r >= c, 1).otherwise(0)).cast("int"))
