"""Means whose result does not depend on how rows are partitioned."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.functions.predicates import finite
from tsscope.sources.tables import quoted

#: Values are added in bands of twelve powers of ten; the middle one runs from 10^-4 to 10^8.
_BAND, _LOWEST = 12, -4
#: Within a band a value is a decimal with 16 digits or more, and ten billion of them can be added.
_EXACT = "decimal(38,20)"


def _rescaled(value: Column, bands: Column) -> Column:
    """The value moved by whole bands; only positive powers of ten are used, which are exact up to 10^22."""
    step = F.pow(F.lit(10.0), F.lit(_BAND) * F.abs(bands))
    return F.when(bands == 0, value).when(bands > 0, value * step).otherwise(value / step)


def stable_means(
    rows: DataFrame, keys: Sequence[str], value: str = "value", parts: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count and arithmetic mean of ``value`` per key, the same for any order of the rows.

    A double sum depends on the order in which Spark happens to add rows, so the
    last bit of a mean can differ between runs, and rank statistics over such
    means then break ties differently.  Here values of like magnitude are added
    exactly as decimals and the few sums of a key are put together from the
    largest to the smallest, so tiny and huge values keep their digits alike.
    An infinite value makes the mean infinite, both kinds make it NaN.

    ``rows`` must hold no null or NaN values.  Returns ``(*keys, n, value)``.  With
    ``parts``, a condition on the row by name, each part has its own ``n_<name>``
    and ``value_<name>``, null for a part without rows.
    """
    v = F.col(quoted(value)).cast("double")
    magnitude = F.floor((F.log10(F.abs(v)) - F.lit(_LOWEST)) / _BAND)
    band = F.when(finite(v), F.coalesce(F.greatest(F.least(magnitude, F.lit(25)), F.lit(-25)), F.lit(0)))  # beyond 25, 10^(12 band) is infinite
    conditions = parts or {"": F.lit(True)}
    marks = {f"_in{i}": condition for i, condition in enumerate(conditions.values())}
    names = [quoted(k) for k in keys]
    marked = rows.select(*names, v.alias("_v"), band.cast("int").alias("_band"), *[c.alias(m) for m, c in marks.items()])
    exact = F.when(F.col("_band").isNotNull(), _rescaled(F.col("_v"), -F.col("_band")).cast(_EXACT))
    infinite = F.when(F.col("_band").isNull(), F.col("_v"))
    sums = marked.groupBy(*names, "_band").agg(*[
        agg for m in marks for agg in (
            F.count_if(F.col(m)).alias(f"{m}_n"),
            F.sum(F.when(F.col(m), exact)).alias(f"{m}_sum"),
            F.sum(F.when(F.col(m), infinite)).alias(f"{m}_infinite"),
        )])
    whole = sums.groupBy(*names).agg(*[
        agg for m in marks for agg in (
            F.sum(f"{m}_n").alias(f"{m}_n"),
            F.sum(f"{m}_infinite").alias(f"{m}_infinite"),
            F.collect_list(F.when(F.col(f"{m}_sum").isNotNull(), F.struct("_band", F.col(f"{m}_sum").alias("sum")))).alias(f"{m}_sums"),
        )])

    def mean(m: str) -> Column:
        n = F.col(f"{m}_n")
        add = lambda total, s: total + _rescaled(s["sum"].cast("double") / n, s["_band"])
        finite_part = F.aggregate(F.reverse(F.array_sort(f"{m}_sums")), F.lit(0.0), add)
        return F.when(n > 0, F.coalesce(F.col(f"{m}_infinite"), finite_part))

    suffixes = [f"_{name}" if name else "" for name in conditions]
    return whole.select(*names, *[
        c for m, s in zip(marks, suffixes) for c in (F.col(f"{m}_n").alias(f"n{s}"), mean(m).alias(f"value{s}"))])
