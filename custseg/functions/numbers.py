"""Strict number parsing and exact integer rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text) -> Column:
    """Text to a 32-bit int; NULL unless it is a sign and digits in range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def strict_double(text) -> Column:
    """Text to a double; NULL unless it is a plain decimal number.

    Rejects forms Java would accept, such as ``NaN``, ``Inf``, ``1e3``,
    ``1.5d`` and a decimal comma.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def floor_div(a, b) -> Column:
    """Integer division rounding toward minus infinity, exact for longs.

    ``a - pmod(a, b)`` is an exact multiple of ``b``; dividing it as a
    decimal keeps every digit, unlike a division of doubles.
    """
    a, b = _col(a).cast("long"), _col(b).cast("long")
    whole = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (whole / b.cast("decimal(38,0)")).cast("long")


def rounded_mean(total, count, digits: int = 2) -> Column:
    """Mean of integers rounded half away from zero, computed exactly.

    ``round(total / count, digits)`` on doubles can land on the wrong side
    of a rounding boundary; this uses integer arithmetic only:
    ``sign(s) * ((2 * 10^d * |s| + n) div (2 * n)) / 10^d``.
    """
    s, n = _col(total).cast("long"), _col(count).cast("long")
    scale = 10**digits
    units = floor_div(F.abs(s) * (2 * scale) + n, n * 2)
    return F.when(n > 0, F.signum(s) * units / F.lit(float(scale)))
