"""Value predicates shared by every series builder.

A *usable* value is neither null nor NaN; infinities stay, because a mean
or a maximum over them is still meaningful.  A *finite* value also excludes
+Inf and -Inf, which distance, rank and quantile statistics cannot use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def usable(value: Column) -> Column:
    """True when the value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def finite(value: Column) -> Column:
    """True when the value is a real number: not null, NaN or infinite."""
    return usable(value) & (value != F.lit(POS_INF)) & (value != F.lit(NEG_INF))


def is_infinite(value: Column) -> Column:
    return value.isNotNull() & ((value == F.lit(POS_INF)) | (value == F.lit(NEG_INF)))


def not_nan(value: Column) -> Column:
    """Drops a NaN aggregate result (a mean over +Inf and -Inf, for one)."""
    return usable(value)
