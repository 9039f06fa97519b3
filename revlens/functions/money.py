"""Money and ratio expressions.

Amounts stay decimal end to end. Ratios reported as decimals are computed in exact decimal arithmetic and
rounded half-up; inputs are narrowed first so Spark keeps enough scale that rounding happens once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARR_TYPE = "decimal(38,2)"


def arr(monthly_value: Column) -> Column:
    """Annual recurring revenue of a monthly value."""
    return monthly_value * F.lit(12)


def money(c: Column, dtype: str = ARR_TYPE) -> Column:
    return c.cast(dtype)


def zero_if_null(c: Column, dtype: str = ARR_TYPE) -> Column:
    return F.coalesce(c.cast(dtype), F.lit(0).cast(dtype))


def percent(numerator: Column, denominator: Column, places: int = 2, dtype: str = ARR_TYPE) -> Column:
    """numerator / denominator * 100, exact decimal, rounded half-up; NULL on a zero or NULL denominator."""
    num = numerator.cast("decimal(20,2)") * F.lit(100)
    den = denominator.cast("decimal(20,2)")
    return F.when(den != 0, F.round(num / den, places)).cast(dtype)


def fraction(numerator: Column, denominator: Column, places: int = 4, dtype: str = "decimal(10,4)") -> Column:
    """numerator / denominator as an exact decimal rounded half-up; NULL on a zero or NULL denominator."""
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return F.when(den != 0, F.round(num / den, places)).cast(dtype)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double: the sum is exact (decimal or integer) and divided once, so
    no intermediate rounding to a fixed scale happens; NULL when there is no value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
