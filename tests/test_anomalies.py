import datetime as dt
import math
import random

import numpy as np

from tsscope.operators import kernels
from tsscope.operators.anomalies import decompose, flag_outliers, stl_iqr_anomalies


def test_iqr_fences(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 19, 100]
    df = spark.createDataFrame([("s", float(v)) for v in values], "k string, value double")
    got = flag_outliers(df, ["k"], "value", 3.0).collect()
    assert {r["lower"] for r in got} == {-9.0} and {r["upper"] for r in got} == {19.0}
    assert [r["value"] for r in got if r["is_anomaly"]] == [100.0]


def _planted(n=140, seed=5):
    rng = random.Random(seed)
    y = [100 + 0.1 * i + 10 * math.sin(2 * math.pi * i / 7) + rng.uniform(-0.5, 0.5) for i in range(n)]
    y[40] += 50
    y[100] -= 50
    return y


def test_stl_kernel_recovers_spikes():
    y = np.array(_planted())
    s, t, r = kernels.stl(y, 7)
    assert np.allclose(s + t + r, y, atol=1e-9)
    top2 = set(np.argsort(-np.abs(r))[:2])
    assert top2 == {40, 100}


def test_stl_operator_flags_spikes_and_short_series(spark):
    y = _planted()
    rows = [("long", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(y)]
    rows += [("short", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(13)]
    s = spark.createDataFrame(rows, "series_id string, ts_index date, value double")
    flagged = stl_iqr_anomalies(s, ["series_id"], period=7).collect()
    spikes = sorted((r["ts_index"] - dt.date(2024, 1, 1)).days for r in flagged if r["is_anomaly"])
    assert 40 in spikes and 100 in spikes
    short = [r for r in flagged if r["series_id"] == "short"]
    assert len(short) == 13 and all(r["season"] is None and r["trend"] is None for r in short)
    parts = decompose(s.where("series_id = 'long'"), ["series_id"]).collect()
    for r in parts:
        assert math.isclose(r["season"] + r["trend"] + r["remainder"], r["observed"], abs_tol=1e-9)


def test_stl_fills_gaps_for_the_fit_only(spark):
    y = _planted()
    rows = [("g", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(y) if i % 10 != 3]
    s = spark.createDataFrame(rows, "series_id string, ts_index date, value double")
    out = decompose(s, ["series_id"]).collect()
    assert len(out) == len(rows)
    assert all(r["trend"] is not None for r in out)


def test_written_components_are_not_computed_again(spark, scratch):
    days = [("a", dt.date(2024, 1, 1) + dt.timedelta(i), float(i % 7)) for i in range(40)]
    series = spark.createDataFrame(days, "series_id string, ts_index date, value double")
    flagged = stl_iqr_anomalies(series, ["series_id"], parts_path=f"{scratch}/parts")
    assert "FlatMapGroupsInPandas" not in flagged._jdf.queryExecution().toString()
    assert sorted(flagged.collect()) == sorted(stl_iqr_anomalies(series, ["series_id"]).collect())
