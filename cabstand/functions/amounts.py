"""Exact arithmetic on amounts and distances.

Source files store these as doubles, whose sums depend on the order of addition. Summing whole hundredths
instead is deterministic on any cluster and allows partial aggregates to be stored and merged.

The scaled values remain doubles so that corrupt amounts cannot cause an overflow. Sums are exact up to 2**53,
or 90 trillion dollars per group, beyond which a result in dollars would lose cent precision anyway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths(col_name: str) -> Column:
    """Convert a column of finite values to the nearest whole number of hundredths, e.g. dollars to cents."""
    return F.expr(f"rint({col_name} * 100) + 0D")


def rounded_mean(total_hundredths: Column, count: Column) -> Column:
    """Return the mean in the original units, rounded half to even at two decimals."""
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(total_hundredths / count) / 100 + 0.0


def exact_sum(col_name: str) -> Column:
    """Sum a column of finite values, exact to two decimals."""
    return F.sum(to_hundredths(col_name)) / 100


def exact_mean(col_name: str) -> Column:
    """Average a column of finite values, rounding half to even at two decimals."""
    return rounded_mean(F.sum(to_hundredths(col_name)), F.count(col_name))
