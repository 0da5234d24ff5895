"""Numeric expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to sum temperatures exactly, whatever the row order.
EXACT_SUM_TYPE = "decimal(30,10)"


def reproducible_mean(x: Column) -> Column:
    """Mean of the non-null values, independent of partitioning and order.

    Summing doubles depends on the order rows meet, so the values are
    summed as decimals (exact for the two-decimal readings sensors send)
    and divided once.  A group holding a value that the decimal type cannot
    state exactly (more than ten decimals, NaN, infinities, huge values)
    falls back to ``avg``, which propagates NaN.  Null when the group has no
    non-null value.
    """
    as_dec = x.try_cast(EXACT_SUM_TYPE)
    as_dec = F.when(as_dec.cast("double") == x, as_dec)
    n = F.count(x)
    exact = F.try_divide(F.sum(as_dec).cast("double"), n)
    return F.when(n == 0, F.lit(None).cast("double")).when(
        F.count(as_dec) == n, exact
    ).otherwise(F.avg(x))


def mean_parts(x: Column) -> list[Column]:
    """Aggregates of one part of a group, from which ``mean_of_parts`` gives
    the whole group's ``reproducible_mean``."""
    as_dec = x.try_cast(EXACT_SUM_TYPE)
    as_dec = F.when(as_dec.cast("double") == x, as_dec)
    return [F.count(x).alias("_n"), F.count(as_dec).alias("_n_exact"), F.sum(as_dec).alias("_exact"), F.sum(x).alias("_sum")]


def mean_of_parts() -> Column:
    """The mean over parts that ``mean_parts`` summed up."""
    n = F.sum("_n")
    whole = F.when(F.sum("_n_exact") == n, F.sum("_exact").cast("double")).otherwise(F.sum("_sum"))
    return F.try_divide(whole, n)


def round1_half_away(x: Column) -> Column:
    """Round to one decimal on the exact binary value, halves away from zero.

    This is how a browser's ``toFixed(1)`` displays a double: 85.25 gives
    85.3, 85.35 (stored as 85.3499...) gives 85.3 and -85.25 gives -85.3.
    With ``a = |x|`` and ``n = floor(10a)``, ``a`` reaches the midpoint
    ``(2n + 1) / 20`` exactly when ``(16a - (2n + 1)) + 4a >= 0``; every
    step of that test is exact in binary floating point.  NaN, infinities
    and values too large to carry a decimal stay as they are.
    """
    a = F.abs(x)
    n = F.floor(a * 10).cast("double")
    up = ((a * 16) - (n * 2 + 1)) + a * 4 >= 0
    rounded = F.signum(x) * F.when(up, n + 1).otherwise(n) / 10
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        F.isnan(x) | (a >= F.lit(1e15)), x
    ).otherwise(rounded)
