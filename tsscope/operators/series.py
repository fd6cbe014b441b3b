"""Build time series from observation tables.

The base series selects a time and a value column, applies optional
half-open bounds ``[start, end)`` on the *raw* time (so they reach the
Parquet scan), replaces the time by its bucket key and drops rows whose key
or value is missing.  Aggregated series group by ``(*by, ts_index)``: every
builder handles many series at once, one per value of the ``by`` columns.

Output columns are always ``(*by, ts_index, value)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tsscope.functions.buckets import FREQUENCIES, bucket, day_from_text
from tsscope.functions.predicates import not_nan, usable
from tsscope.functions.quantiles import DEFAULT_PROBS, exact_quantiles, quantile_label
from tsscope.sources.catalog import DEFAULT_TARGET, DEFAULT_THRESHOLD
from tsscope.sources.tables import quoted

AggSpec = str | Callable[[Column], Column]
AGGREGATES = ("mean", "count", "count_above", "count_equal")


def _typed_bound(df: DataFrame, time_col: str, bound) -> Column:
    dtype = df.schema[time_col].dataType
    return F.lit(bound).cast(dtype)


def bounded(df: DataFrame, time_col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= t < end``; a ``None`` bound means no bound."""
    t = F.col(quoted(time_col))
    if start is not None:
        df = df.where(t >= _typed_bound(df, time_col, start))
    if end is not None:
        df = df.where(t < _typed_bound(df, time_col, end))
    return df


def series_base(
    df: DataFrame,
    time_col: str,
    value_col: str,
    by: Sequence[str] = (),
    freq: str = "point",
    start=None,
    end=None,
    keep: Callable[[Column], Column] = usable,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Unaggregated series: one row per input row with a key and a kept value.

    ``keep`` decides which values enter (default: not null and not NaN).
    ``extra`` columns are carried along unchanged.  Text times are bucketed by
    the date they start with; text without a real date is dropped.
    """
    if freq not in FREQUENCIES:
        raise ValueError(f"unknown frequency {freq!r}; expected one of {FREQUENCIES}")
    src = bounded(df, time_col, start, end)
    t = F.col(quoted(time_col))
    v = F.col(quoted(value_col))
    if isinstance(df.schema[time_col].dataType, StringType) and freq not in ("point", "exact"):
        t = day_from_text(t)
    src = src.where(t.isNotNull() & keep(v))
    return src.select(
        *[F.col(quoted(b)) for b in by],
        bucket(t, freq).alias("ts_index"),
        v.alias("value"),
        *[F.col(quoted(e)) for e in extra],
    )


def aggregate_column(
    agg: AggSpec,
    value: Column,
    threshold: float = DEFAULT_THRESHOLD,
    target: float = DEFAULT_TARGET,
) -> Column:
    """Aggregate expression of a named aggregate or a ``Column -> Column`` callable."""
    if callable(agg):
        return agg(value)
    if agg == "mean":
        return F.avg(value)
    if agg == "count":
        return F.count(F.lit(1))
    if agg == "count_above":
        return F.count_if(value >= F.lit(float(threshold)))
    if agg == "count_equal":
        return F.count_if(value == F.lit(float(target)))
    raise ValueError(f"unknown aggregate {agg!r}; expected one of {AGGREGATES} or a callable")


def aggregate_series(
    base: DataFrame,
    by: Sequence[str] = (),
    agg: AggSpec = "mean",
    threshold: float = DEFAULT_THRESHOLD,
    target: float = DEFAULT_TARGET,
) -> DataFrame:
    """Group a base series by ``(*by, ts_index)``; drop null or NaN results."""
    out = base.groupBy(*[quoted(b) for b in by], "ts_index").agg(
        aggregate_column(agg, F.col("value"), threshold, target).alias("value")
    )
    return out.where(not_nan(F.col("value")))


def build_series(
    df: DataFrame,
    time_col: str,
    value_col: str,
    by: Sequence[str] = (),
    freq: str = "point",
    agg: AggSpec = "mean",
    start=None,
    end=None,
    threshold: float = DEFAULT_THRESHOLD,
    target: float = DEFAULT_TARGET,
    sort: bool = True,
) -> DataFrame:
    """Main entry point: base series, aggregate, clean, sort.

    At ``point`` frequency the aggregate is ignored and raw times are kept.
    ``exact`` groups rows that share one raw time.
    """
    base = series_base(df, time_col, value_col, by, freq, start, end)
    out = base if freq == "point" else aggregate_series(base, by, agg, threshold, target)
    return order_series(out, by) if sort else out


def order_series(series: DataFrame, by: Sequence[str] = (), tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Ascending by ``(*by, ts_index)``; ties are ordered only by ``tie_breakers``."""
    return series.orderBy(*[quoted(b) for b in by], "ts_index", *tie_breakers)


def with_position(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``position``: 1-based rank of each row in ``ts_index`` order within its series.

    Series are bucketed (one row per key and bucket), so a per-series window
    holds a bounded number of rows.
    """
    w = Window.partitionBy(*[quoted(b) for b in by]).orderBy("ts_index")
    return series.withColumn("position", F.row_number().over(w).cast("int"))


def quantile_series(
    df: DataFrame,
    time_col: str,
    value_col: str,
    by: Sequence[str] = (),
    freq: str = "day",
    probs: Sequence[float] = DEFAULT_PROBS,
    start=None,
    end=None,
    sort: bool = True,
) -> DataFrame:
    """Exact quantiles per bucket in long form ``(*by, ts_index, qp, value)``.

    ``qp`` labels each probability as a percentage (``'95%'``); NaN results
    (a bucket holding both infinities) are dropped.
    """
    base = series_base(df, time_col, value_col, by, freq, start, end)
    q = exact_quantiles(base, [*by, "ts_index"], "value", probs)
    labels = F.element_at(F.array(*[F.lit(quantile_label(p)) for p in probs]), F.col("p_index") + 1)
    out = q.select(*[quoted(b) for b in by], "ts_index", labels.alias("qp"), "value", "p_index").where(
        not_nan(F.col("value"))
    )
    if sort:
        out = out.orderBy(*[quoted(b) for b in by], "ts_index", "p_index")
    return out.drop("p_index")


def view_range(series: DataFrame, start=None, end=None) -> DataFrame:
    """Cut a built series to ``start <= ts_index < end`` without recomputing buckets."""
    return bounded(series, "ts_index", start, end)


def thin(series: DataFrame, by: Sequence[str] = (), target: int = 30) -> DataFrame:
    """Keep about ``target`` evenly spaced rows of each series for display.

    With n rows numbered 1..n in ``ts_index`` order, the stride s is 1 when
    n <= target, else n/target rounded half to even; rows with
    (position - 1) mod s = 0 stay.  ``target`` is not a cap.
    """
    w = Window.partitionBy(*[quoted(b) for b in by])
    numbered = with_position(series, by).withColumn("_n", F.count(F.lit(1)).over(w))
    stride = F.when(
        F.col("_n") <= F.lit(target), F.lit(1)
    ).otherwise(F.bround(F.col("_n") / F.lit(float(target)), 0).cast("int"))
    return numbered.where(((F.col("position") - 1) % stride) == 0).drop("_n")


def fill_calendar(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A daily series on every calendar day from its first to its last.

    ``series`` holds one row per key and date.  Days without one get the value on
    the straight line between their neighbours, however far apart those are, and
    ``is_filled`` true.  Returns ``(*by, ts_index, value, is_filled)``.
    """
    keys = [quoted(b) for b in by]
    w = Window.partitionBy(*keys).orderBy("ts_index")
    days = F.coalesce(F.date_diff(F.lead("ts_index").over(w), "ts_index"), F.lit(1))
    steps = series.select(*keys, "ts_index", "value", days.alias("_days"), F.lead("value").over(w).alias("_next"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_step"))
    part = F.col("_step") / F.col("_days")
    return steps.select(
        *keys, F.date_add("ts_index", F.col("_step")).alias("ts_index"),
        F.when(F.col("_step") == 0, F.col("value")).otherwise((1 - part) * F.col("value") + part * F.col("_next")).alias("value"),
        (F.col("_step") > 0).alias("is_filled"))


ALIGNMENTS = ("center", "right", "left")


def rolling(
    series: DataFrame,
    k: int,
    by: Sequence[str] = (),
    agg: Callable[[Column], Column] = F.avg,
    align: str = "center",
    value_col: str = "value",
    out_col: str = "rolling_mean",
) -> DataFrame:
    """Rolling aggregate over ``k`` rows in ``ts_index`` order; null when incomplete."""
    if align == "center":
        lo, hi = -((k - 1) // 2), k // 2
    elif align == "right":
        lo, hi = 1 - k, 0
    elif align == "left":
        lo, hi = 0, k - 1
    else:
        raise ValueError(f"unknown alignment {align!r}; expected one of {ALIGNMENTS}")
    w = Window.partitionBy(*[quoted(b) for b in by]).orderBy("ts_index").rowsBetween(lo, hi)
    v = F.col(quoted(value_col))
    full = F.count(F.lit(1)).over(w) == F.lit(k)
    return series.withColumn(out_col, F.when(full, agg(v).over(w).cast("double")))
