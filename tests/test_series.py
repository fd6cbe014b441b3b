"""Series builders on a small hand-made observation table with missing values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tsscope.operators.series import (
    build_series,
    quantile_series,
    rolling,
    series_base,
    thin,
    view_range,
    with_position,
)

NAN = float("nan")
V1 = "TABLE1.SCORE_VAR1"


@pytest.fixture(scope="module")
def obs(spark):
    T = dt.datetime
    rows = [
        (T(2024, 1, 2, 0, 0, 0), 900.0, 1.0),
        (T(2024, 1, 1, 8, 0, 0), 100.0, 2.0),
        (T(2024, 1, 1, 8, 0, 0), 900.0, None),
        (T(2024, 1, 1, 23, 59, 59), 950.0, 4.0),
        (T(2024, 1, 2, 12, 0, 0), None, 5.0),
        (T(2024, 1, 3, 9, 0, 0), NAN, 6.0),
        (None, 500.0, 7.0),
        (T(2024, 1, 8, 0, 0, 0), 300.0, None),
        (T(2024, 2, 1, 0, 0, 0), 1000.0, 9.0),
    ]
    return spark.createDataFrame(rows, f"TS timestamp_ntz, `{V1}` double, `TABLE1.SCORE_VAR2` double")


def _series(df):
    return [(r["ts_index"], r["value"]) for r in df.collect()]


def test_daily_aggregates(obs):
    d = dt.date
    assert _series(build_series(obs, "TS", V1, freq="day", agg="mean")) == [
        (d(2024, 1, 1), 650.0), (d(2024, 1, 2), 900.0), (d(2024, 1, 8), 300.0), (d(2024, 2, 1), 1000.0)]
    assert [v for _, v in _series(build_series(obs, "TS", V1, freq="day", agg="count"))] == [3, 1, 1, 1]
    assert [v for _, v in _series(build_series(obs, "TS", V1, freq="day", agg="count_above"))] == [2, 1, 0, 1]
    assert [v for _, v in _series(build_series(obs, "TS", V1, freq="day", agg="count_equal"))] == [1, 1, 0, 0]


def test_weekly_and_monthly(obs):
    assert _series(build_series(obs, "TS", V1, freq="week")) == [
        ("2024-01", 712.5), ("2024-02", 300.0), ("2024-05", 1000.0)]
    assert _series(build_series(obs, "TS", V1, freq="month")) == [("2024-01", 630.0), ("2024-02", 1000.0)]
    assert [v for _, v in _series(build_series(obs, "TS", V1, freq="month", agg="count_above"))] == [3, 1]


def test_stddev_drops_undefined_buckets(obs):
    got = _series(build_series(obs, "TS", V1, freq="day", agg=F.stddev_samp))
    assert len(got) == 1 and got[0][0] == dt.date(2024, 1, 1)
    assert math.isclose(got[0][1], 476.969601, rel_tol=1e-8)


def test_bounds_are_half_open(obs):
    got = series_base(obs, "TS", V1, start="2024-01-01 08:00:00", end="2024-01-02 00:00:00")
    assert sorted(r["value"] for r in got.collect()) == [100.0, 900.0, 950.0]
    assert series_base(obs, "TS", V1, start="2025-01-01 00:00:00").count() == 0


def test_point_ignores_aggregate_and_exact_groups(obs):
    assert build_series(obs, "TS", V1, freq="point", agg="count").count() == 6
    exact = build_series(obs, "TS", V1, freq="exact", agg="mean").collect()
    assert len(exact) == 5 and exact[0]["value"] == 500.0


def test_unknown_names_raise(obs):
    with pytest.raises(ValueError):
        build_series(obs, "TS", V1, freq="hour")
    with pytest.raises(ValueError):
        build_series(obs, "TS", V1, freq="day", agg="median-ish")


def test_quantiles(obs):
    got = quantile_series(obs, "TS", V1, freq="day").collect()
    first = [(r["qp"], r["value"]) for r in got if r["ts_index"] == dt.date(2024, 1, 1)]
    assert first == [("50%", 900.0), ("75%", 925.0), ("95%", 945.0), ("98%", 948.0), ("99%", 949.0)]
    week = [r["value"] for r in quantile_series(obs, "TS", V1, freq="week").collect() if r["ts_index"] == "2024-01"]
    assert [round(v, 6) for v in week] == [900.0, 912.5, 942.5, 947.0, 948.5]


def test_quantiles_with_infinities(spark):
    inf = float("inf")
    df = spark.createDataFrame(
        [("a", 1.0), ("a", inf), ("b", -inf), ("b", inf), ("c", 2.0), ("c", 2.0)], "k string, v double"
    ).withColumn("t", F.lit(dt.datetime(2024, 1, 1)))
    got = {(r["k"], r["qp"]): r["value"] for r in quantile_series(df, "t", "v", ["k"], freq="day", probs=(0.0, 0.5, 1.0)).collect()}
    assert got[("a", "0%")] == 1.0 and got[("a", "50%")] == inf and got[("a", "100%")] == inf
    assert ("b", "50%") not in got  # -Inf and +Inf interpolate to NaN, which is dropped
    assert got[("b", "0%")] == -inf
    assert got[("c", "50%")] == 2.0


def test_thin_strides(spark):
    rows = []
    for n in (30, 31, 44, 45, 75, 105, 360):
        rows += [(f"s{n}", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(n)]
    s = spark.createDataFrame(rows, "series_id string, ts_index date, value double")
    kept = {r["series_id"]: r["count"] for r in thin(s, ["series_id"]).groupBy("series_id").count().collect()}
    assert kept == {"s30": 30, "s31": 31, "s44": 44, "s45": 23, "s75": 38, "s105": 27, "s360": 30}


def test_rolling_and_position(spark):
    s = spark.createDataFrame(
        [("a", dt.date(2024, 1, i + 1), v) for i, v in enumerate([1.0, 2.0, 6.0, 4.0, 8.0])],
        "series_id string, ts_index date, value double",
    )
    got = rolling(s, 3, ["series_id"]).orderBy("ts_index").collect()
    assert [r["rolling_mean"] for r in got] == [None, 3.0, 4.0, 6.0, None]
    right = rolling(s, 3, ["series_id"], align="right").orderBy("ts_index").collect()
    assert [r["rolling_mean"] for r in right] == [None, None, 3.0, 4.0, 6.0]
    pos = with_position(s, ["series_id"]).orderBy("ts_index").collect()
    assert [r["position"] for r in pos] == [1, 2, 3, 4, 5]


def test_view_range_keeps_bucket_values(obs):
    full = build_series(obs, "TS", V1, freq="week")
    cut = view_range(full, "2024-02", "2024-05")
    assert _series(cut) == [("2024-02", 300.0)]


def test_text_times_give_days_and_drop_what_is_no_date(spark):
    # made up for the test, the broken times too
    rows = [("2024-1-5", 1.0), ("2024-01-05 25:61:00", 3.0), ("2024-02-30", 5.0), ("2024", 7.0), ("junk", 9.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "t string, v double")
    assert [tuple(r) for r in build_series(df, "t", "v", freq="day").collect()] == [(dt.date(2024, 1, 5), 2.0)]
    assert [tuple(r) for r in build_series(df, "t", "v", freq="month").collect()] == [("2024-01", 2.0)]
