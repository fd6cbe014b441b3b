import datetime as dt
import math
import random

import numpy as np

from tsscope.functions.ordered import running_counts
from tsscope.functions.quantiles import exact_quantiles
from tsscope.operators.compare import series_ratio, wasserstein

NAN = float("nan")


def d(i):
    return dt.date(2024, 1, i)


def test_ratio_edge_cases(spark):
    num = spark.createDataFrame([(d(1), 2.0), (d(3), 5.0), (d(5), 7.0), (d(6), -1.0), (d(7), NAN), (d(8), 3.0)],
                                "ts_index date, value double")
    den = spark.createDataFrame([(d(1), 4.0), (d(2), 8.0), (d(3), 0.0), (d(4), 0.0), (d(6), 0.0), (d(7), 2.0),
                                 (d(8), None)], "ts_index date, value double")
    got = {r["ts_index"].day: r["value"] for r in series_ratio(num, den).collect()}
    assert got[1] == 0.5 and got[2] == 0.0 and got[3] == math.inf and math.isnan(got[4])
    assert 5 not in got and got[6] == -math.inf and got[7] == 0.0 and got[8] is None


def _w(spark, left, right):
    rows = [("k", "left", float(v)) for v in left] + [("k", "right", float(v)) for v in right]
    df = spark.createDataFrame(rows, "k string, side string, value double")
    return wasserstein(df, ["k"]).collect()


def test_wasserstein_cases(spark):
    assert _w(spark, [0, 1, 3], [5, 6, 8])[0]["distance"] == 5.0
    assert _w(spark, [0, 10], [5])[0]["distance"] == 5.0
    assert math.isclose(_w(spark, [0, 0, 4], [0, 4])[0]["distance"], 2 / 3)
    assert _w(spark, [7], [7])[0]["distance"] == 0.0
    r = _w(spark, [1], [])[0]
    assert r["distance"] is None and r["n_left"] == 1 and r["n_right"] == 0


def _np_wasserstein(a, b):
    xs = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), xs, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
    return float(np.sum(np.abs(fa - fb)[:-1] * np.diff(xs)))


def test_wasserstein_against_numpy_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    data = {}
    for key, n in (("hot", 3000), ("a", 40), ("b", 5)):
        left = [round(rng.gauss(0, 1), 2) for _ in range(n)]
        right = [round(rng.gauss(0.3, 1.5), 2) for _ in range(n // 2 + 1)]
        data[key] = (left, right)
        rows += [(key, "left", v) for v in left] + [(key, "right", v) for v in right]
    df = spark.createDataFrame(rows, "k string, side string, value double")
    got = {r["k"]: r["distance"] for r in wasserstein(df, ["k"], blocks=16).collect()}
    for key, (left, right) in data.items():
        assert math.isclose(got[key], _np_wasserstein(np.array(left), np.array(right)), rel_tol=1e-9)


def test_running_counts_blocked_equals_single_block(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else "cold", float(v), 1) for i, v in enumerate(rng.sample(range(100000), 5000))]
    df = spark.createDataFrame(rows, "k string, v double, c int")
    one = {(r["k"], r["v"]): (r["cum_c"], r["next_value"]) for r in running_counts(df, ["k"], "v", ["c"], 1).collect()}
    many = {(r["k"], r["v"]): (r["cum_c"], r["next_value"]) for r in running_counts(df, ["k"], "v", ["c"], 32).collect()}
    assert one == many


def test_exact_quantiles_against_numpy(spark):
    rng = random.Random(11)
    vals = {"x": [rng.randint(0, 50) * 1.0 for _ in range(2001)], "y": [rng.random() for _ in range(7)],
            "z": [4.0]}
    df = spark.createDataFrame([(k, v) for k, vs in vals.items() for v in vs], "k string, v double")
    probs = (0.0, 0.25, 0.5, 0.95, 0.99, 1.0)
    got = {(r["k"], r["p"]): r["value"] for r in exact_quantiles(df, ["k"], "v", probs, blocks=8).collect()}
    for k, vs in vals.items():
        for p in probs:
            assert math.isclose(got[(k, p)], float(np.quantile(vs, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_no_python_in_native_plans(spark):
    df = spark.createDataFrame([("k", "left", 1.0)], "k string, side string, value double")
    plan = wasserstein(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hot_keys_are_split_by_value(spark):
    rng = np.random.default_rng(8)
    values = sorted({float(v) for v in [*rng.lognormal(0, 3, 400), *(-rng.lognormal(0, 3, 400)), *(2.0**k for k in range(-9, 9)), 0.0, 1e300, -1e300, float("inf"), float("-inf")]})
    df = spark.createDataFrame([("hot", v, i % 3 + 1) for i, v in enumerate(values)], "k string, v double, c long")
    rows = sorted(running_counts(df, ["k"], "v", ["c"]).collect(), key=lambda r: r["v"])
    assert [r["cum_c"] for r in rows] == np.cumsum([i % 3 + 1 for i in range(len(values))]).tolist()
    assert [r["next_value"] for r in rows] == [*values[1:], None]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = running_counts(df, ["k"], "v", ["c"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    window = plan[plan.index("Window [") :]
    assert "_blk" in window[window.index("hashpartitioning(") :].split("\n")[0]
