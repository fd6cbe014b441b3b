"""Anomaly flags: interquartile fences, rolling residuals and STL + IQR.

* :func:`iqr_fences` / :func:`flag_outliers` - Tukey fences
  ``q1 - k(q3 - q1)`` and ``q3 + k(q3 - q1)`` per series from exact
  quartiles; values strictly outside are anomalies (a value on a fence is
  not).
* :func:`rolling_residual_outliers` - fences on the residual of a series
  from its centred rolling mean.
* :func:`anomaly_events` - runs of flagged days, and how many series share them.
* :func:`decompose` - STL per series (Python worker per series, after Spark
  has reduced the readings to one row per bucket).
* :func:`stl_iqr_anomalies` - fences on the STL remainder, plus the band of
  expected values.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsscope.functions.quantiles import approx_quantiles, exact_quantiles_wide
from tsscope.operators import kernels
from tsscope.operators.series import rolling
from tsscope.plans.workspace import write_table
from tsscope.sources.tables import quoted

cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def iqr_fences(
    df: DataFrame, keys: Sequence[str], value: str = "value", k: float = 3.0, approx_error: float | None = None
) -> DataFrame:
    """Per key: ``n, q1, q3, lower, upper`` from type-7 quartiles of ``value``.

    ``df`` must hold only the values to use.  With ``approx_error`` set, the
    quartiles come from bounded-memory summaries with that rank error.
    """
    keys = list(keys)
    if approx_error is None:
        q = exact_quantiles_wide(df, keys, value, (0.25, 0.75), ("q1", "q3"))
    else:
        q = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), approx_quantiles(F.col(value), (0.25, 0.75), approx_error).alias("_q")
        ).select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *keys, "n", "q1", "q3",
        (F.col("q1") - F.lit(float(k)) * iqr).alias("lower"),
        (F.col("q3") + F.lit(float(k)) * iqr).alias("upper"),
    )


def outside(value, lower, upper):
    return (value < lower) | (value > upper)


def flag_outliers(
    df: DataFrame, keys: Sequence[str], value: str = "value", k: float = 3.0, fence_rows: DataFrame | None = None
) -> DataFrame:
    """Every row of ``df`` with its key's ``lower``, ``upper`` and ``is_anomaly``.

    Fences are computed over the non-null values of ``value``; a row whose
    value is null is never an anomaly.  The per-key fence table has one row
    per key and joins back to the rows.
    """
    keys = list(keys)
    sample = df.where(F.col(quoted(value)).isNotNull()) if fence_rows is None else fence_rows
    fences = iqr_fences(sample.select(*keys, quoted(value)), keys, value, k).select(*keys, "lower", "upper")
    out = df.join(fences, keys, "left")
    flag = F.coalesce(outside(F.col(quoted(value)), F.col("lower"), F.col("upper")), F.lit(False))
    return out.withColumn("is_anomaly", flag)


def rolling_residual_outliers(series: DataFrame, by: Sequence[str], window: int = 7, k: float = 3.0) -> DataFrame:
    """Flag rows of a bucketed series far from their centred rolling mean.

    ``residual = value - rolling mean`` (null where the window is
    incomplete); fences over each series' non-null residuals.
    """
    rolled = rolling(series, window, by, out_col="_rolling")
    with_res = rolled.withColumn("residual", F.col("value") - F.col("_rolling")).drop("_rolling")
    return flag_outliers(with_res, list(by), "residual", k)


def anomaly_events(flagged: DataFrame, member: str, by: Sequence[str]) -> DataFrame:
    """Runs of flagged days of each series, and how many members share them.

    ``flagged`` holds one row per series and day with ``value``, ``residual`` and
    ``is_anomaly``; a series is a ``member`` (a feed) and the columns ``by`` (its variable).
    An event is a longest run of flagged days that follow each other on the
    calendar.  Returns ``(member, *by, first_day, last_day, n_days, peak_day,
    peak_value, n_members)``: the peak is the day with the largest absolute
    residual, the earliest of equal ones, and ``n_members`` counts the members with a
    flagged day of the same ``by`` within the event, this one included.

    Members are counted on their first flagged day of the event only: those whose
    previous flagged day lies before its start.  Counts by day and distance to
    the previous flagged day give that without pairing members.
    """
    keys, shared = [quoted(c) for c in (member, *by)], [quoted(c) for c in by]
    w = Window.partitionBy(*keys).orderBy("ts_index")
    since = F.coalesce(F.date_diff("ts_index", F.lag("ts_index").over(w)), F.lit(2**31 - 1))
    days = flagged.where("is_anomaly").select(*keys, "ts_index", "value", "residual", since.alias("_since"))
    start = F.last(F.when(F.col("_since") > 1, F.col("ts_index")), ignorenulls=True).over(w)
    days = days.withColumn("first_day", start)

    counts = days.groupBy(*shared, "ts_index", "_since").agg(F.count("*").alias("_n"))
    counts = counts.groupBy(*shared, "ts_index").agg(F.collect_list(F.struct("_since", "_n")).alias("_members"))
    elapsed = F.date_diff("ts_index", "first_day")
    new = F.aggregate("_members", F.lit(0).cast("long"), lambda n, m: n + F.when(m["_since"] > elapsed, m["_n"]).otherwise(0))
    peak = F.min_by(F.struct("ts_index", "value"), F.struct(-F.abs("residual"), "ts_index"))
    events = days.join(counts, [*by, "ts_index"]).withColumn("_new", new).groupBy(*keys, "first_day").agg(
        F.max("ts_index").alias("last_day"), F.count("*").alias("n_days"), peak.alias("_peak"), F.sum("_new").alias("n_members"))
    return events.select(
        *keys, "first_day", "last_day", "n_days", F.col("_peak.ts_index").alias("peak_day"),
        F.col("_peak.value").alias("peak_value"), "n_members")


# ------------------------------------------------------------------ STL

_STL_OUT = ("observed", "season", "trend", "remainder")


def _stl_frame(pdf: pd.DataFrame, keys: list[str], period: int, seasonal: int, robust: bool, step: str) -> pd.DataFrame:
    pdf = pdf.sort_values("ts_index")
    days = pd.to_datetime(pdf["ts_index"])
    values = pdf["value"].to_numpy(dtype=float)
    out = pd.DataFrame({k: pdf[k].to_numpy() for k in keys})
    out["ts_index"] = pdf["ts_index"].to_numpy()
    out["observed"] = values
    season = np.full(len(pdf), np.nan)
    trend = np.full(len(pdf), np.nan)
    if len(pdf) > 0:
        grid = pd.date_range(days.min(), days.max(), freq=step)
        if len(grid) >= 2 * period:
            full = pd.Series(values, index=days).groupby(level=0).mean().reindex(grid)
            filled = full.interpolate(method="linear", limit_direction="both").to_numpy()
            s, t, _ = kernels.stl(filled, period, seasonal=seasonal, robust=robust)
            pos = grid.get_indexer(days)
            season, trend = s[pos], t[pos]
    out["season"] = season
    out["trend"] = trend
    out["remainder"] = values - season - trend
    for c in ("season", "trend", "remainder"):
        out[c] = out[c].where(np.isfinite(out[c]), None)
    return out


def decompose(
    series: DataFrame,
    by: Sequence[str],
    period: int = 7,
    seasonal: int = 13,
    robust: bool = True,
    step: str = "D",
) -> DataFrame:
    """STL of every series: ``(*by, ts_index, observed, season, trend, remainder)``.

    ``series`` is a bucketed series with a date ``ts_index`` (``day`` or
    ``iso_week``; ``step`` is the grid step, ``'D'`` or ``'7D'``).  Gaps are
    filled by linear interpolation for the fit only; just observed rows are
    returned.  A series spanning fewer than two periods gets null
    components.  Non-finite values are left out of the fit.
    """
    keys = list(by)
    clean = series.where(F.col("value").isNotNull() & ~F.isnan("value")
                         & (F.abs(F.col("value")) != F.lit(float("inf"))))
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField("ts_index", T.DateType(), True)]
        + [T.StructField(c, T.DoubleType(), True) for c in _STL_OUT]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _stl_frame(pdf, keys, period, seasonal, robust, step)

    return clean.select(*keys, "ts_index", F.col("value").cast("double").alias("value")).groupBy(
        *keys
    ).applyInPandas(run, schema)


def stl_iqr_anomalies(
    series: DataFrame, by: Sequence[str], period: int = 7, k: float = 3.0, seasonal: int = 13, robust: bool = True,
    parts_path: str | None = None,
) -> DataFrame:
    """STL, then interquartile fences on each series' remainder.

    Adds ``lower`` and ``upper`` (remainder fences), ``expected_lower`` and
    ``expected_upper`` (season + trend plus each fence) and ``is_anomaly``.
    Fences and flags each read the remainders; with ``parts_path``, a new folder,
    the components are written there first and no series is decomposed twice.
    """
    parts = decompose(series, by, period, seasonal, robust)
    if parts_path:
        parts = write_table(parts, parts_path)
    flagged = flag_outliers(parts, list(by), "remainder", k)
    base = F.col("season") + F.col("trend")
    return flagged.select(
        *by, "ts_index", *_STL_OUT, "lower", "upper",
        (base + F.col("lower")).alias("expected_lower"),
        (base + F.col("upper")).alias("expected_upper"),
        "is_anomaly",
    )
