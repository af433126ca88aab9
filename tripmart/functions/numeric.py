"""Exact-decimal aggregation of dollar and mile values.

Spark's ``round`` on a double already rounds the double's decimal text,
halves away from zero (1.005 gives 1.01), which is what a person reading the
number expects. Money totals and means here go one step further: they add the
exact decimals of each value's shortest text, so a total does not depend on
the order in which partitions are added, and NaN or NULL amounts are skipped.

Adding decimals row by row is slow (Spark holds wide decimals as Java
``BigDecimal``), so each value is one of three parts:

* a whole number of cents, added as a ``bigint``, when the value is exactly a
  cent amount. Below 10^13 in size a double's cents are distinguishable, so
  when ``floor(100 x + 0.5) / 100 == x`` the shortest text of ``x`` is exactly
  that many cents. Dollar amounts and metered miles almost always are;
* the exact ``decimal(38,18)`` of every other value below 10^15 in size, which
  is usually NULL and so costs nothing to add;
* the value itself, as a double, when it is larger or infinite.

The sums are combined once per group, not once per row. When no value
needed the decimal part, every result equals the all-decimal computation to
the last bit; otherwise the total is carried at 17 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal used for money: 20 integer and 18 fractional digits.
MONEY = T.DecimalType(38, 18)
# Largest magnitude handled as whole cents.
CENT_LIMIT = 1e13
# Values from here on have no exact cents left to keep, and are added as doubles.
DECIMAL_LIMIT = 1e15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(c: str | Column) -> Column:
    """The exact decimal of a double's shortest text; NULL for NULL, NaN and infinity."""
    x = _col(c)
    return F.when(~F.isnan(x), x).try_cast(MONEY)


def cents(c: str | Column) -> Column:
    """The value as a whole number of cents when it is exactly one, else NULL."""
    x = _col(c)
    whole = F.floor(x * 100 + 0.5)
    return F.when((F.abs(x) < CENT_LIMIT) & (whole / 100 == x), whole)


def non_cents(c: str | Column) -> Column:
    """The exact decimal of a value below the decimal limit that is not a whole number of cents, else NULL."""
    x = _col(c)
    return F.when(cents(x).isNull() & (F.abs(x) < DECIMAL_LIMIT), x).try_cast(MONEY)


def beyond_decimals(c: str | Column) -> Column:
    """The value itself when it is infinite or too large for an exact decimal, else NULL."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) >= DECIMAL_LIMIT), x)


def _cent_total(cent_sum: Column, scale_digits: int = 22) -> Column:
    # bigint cents -> exact decimal(22,2) dollars
    return (cent_sum.cast(T.DecimalType(scale_digits, 0)) * F.lit(0.01).cast(T.DecimalType(2, 2))).cast(
        T.DecimalType(scale_digits, 2))


def combined_total(cent_sum: Column, decimal_sum: Column) -> Column:
    """Exact total of the two parts as ``decimal(38,18)``; NULL when both are NULL."""
    dollars = _cent_total(cent_sum)
    mixed = (F.coalesce(dollars, F.lit(0).cast(T.DecimalType(22, 2))) + decimal_sum).cast(MONEY)
    return F.when(decimal_sum.isNull(), dollars.cast(MONEY)).otherwise(mixed)


def combined_mean(cent_sum: Column, decimal_sum: Column, n: Column) -> Column:
    """Exact mean of the parts over ``n`` values, rounded half up at 18 places."""
    count = n.cast(T.DecimalType(15, 0))
    fast = F.try_divide(_cent_total(cent_sum), count).cast(MONEY)
    slow = F.try_divide(combined_total(cent_sum, decimal_sum), count).cast(MONEY)
    return F.when(decimal_sum.isNull(), fast).otherwise(slow)


def _parts(c: str | Column) -> tuple[Column, Column, Column, Column]:
    cent_part, decimal_part, large_part = cents(c), non_cents(c), beyond_decimals(c)
    return F.sum(cent_part), F.sum(decimal_part), F.sum(large_part), F.count(cent_part) + F.count(decimal_part) + F.count(large_part)


def _with_large(exact: Column, large: Column) -> Column:
    """The exact figure as a double, plus the part that only doubles hold."""
    figure = exact.cast(T.DoubleType())
    return F.when(large.isNull(), figure).otherwise(F.coalesce(figure, F.lit(0.0)) + large)


def total_2dp(cent_sum: Column, decimal_sum: Column, large_sum: Column) -> Column:
    """The total of the three summed parts, rounded to cents, as a double."""
    return _with_large(F.round(combined_total(cent_sum, decimal_sum), 2), large_sum)


def exact_sum(c: str | Column) -> Column:
    """Aggregate: unrounded exact sum as a double; NULL and NaN skipped, NULL when none is left."""
    s_cents, s_decimal, s_large, _ = _parts(c)
    return _with_large(combined_total(s_cents, s_decimal), s_large)


def exact_sum_2dp(c: str | Column) -> Column:
    """Aggregate: exact sum rounded to cents, as a double; NULL when nothing is added."""
    return total_2dp(*_parts(c)[:3])


def exact_mean(c: str | Column) -> Column:
    """Aggregate: unrounded exact mean as a double; NaN and NULL left out."""
    s_cents, s_decimal, s_large, n = _parts(c)
    return _with_large(combined_mean(s_cents, s_decimal, n), F.try_divide(s_large, n))


def exact_mean_2dp(c: str | Column) -> Column:
    """Aggregate: exact mean rounded to cents, as a double; NaN and NULL left out."""
    s_cents, s_decimal, s_large, n = _parts(c)
    return _with_large(F.round(combined_mean(s_cents, s_decimal, n), 2), F.try_divide(s_large, n))
