"""Jobs over all variables on rows made up for the test."""

import datetime as dt
from itertools import permutations

import numpy as np
import pytest

from tsscope.operators import kernels
from tsscope.operators.anomalies import anomaly_events
from tsscope.operators.changepoints import split_significance
from tsscope.operators.compare import correlations
from tsscope.operators.series import fill_calendar
from tsscope.plans import variable_jobs
from tsscope.plans.workspace import table_dir
from tsscope.sources.stored_table import StoredTable


def day(n):
    return dt.date(2024, 2, 26) + dt.timedelta(days=n)


def test_significance_equals_all_orders(spark):
    rng = np.random.default_rng(3)
    made = {f"{n}-{i}": rng.integers(0, top, n).astype(float) for n in (4, 5, 6, 7) for i, top in enumerate((1, 3, 100))}
    rows = [(k, i, float(v)) for k, x in made.items() for i, v in enumerate(x)] + [("short", i, 1.0) for i in range(3)]
    got = {r["series"]: r for r in split_significance(spark.createDataFrame(rows, "series string, ts_index int, value double"), ["series"]).collect()}
    assert got.keys() == made.keys()
    for k, x in made.items():
        own = kernels.best_split(x)[1]
        share = np.mean([kernels.best_split(np.array(order))[1] >= own - 1e-9 for order in permutations(x)])
        assert abs(got[k]["p_value"] - share) < 0.01
        assert got[k]["n"] == len(x) and got[k]["is_change"] == (got[k]["p_value"] < 0.05)
        assert got[k]["p_value"] == 1 or x.min() < x.max()


def test_significance_depends_on_ranks_only(spark):
    x = np.random.default_rng(4).normal(size=20) + np.repeat([0, 2], 10)
    rows = [(k, i, float(v * scale + shift)) for k, scale, shift in (("a", 1, 0), ("b", 1e-12, 0), ("c", 1, 1000)) for i, v in enumerate(x)]
    got = split_significance(spark.createDataFrame(rows, "series string, ts_index int, value double"), ["series"]).drop("series").distinct().collect()
    assert len(got) == 1 and got[0]["is_change"] and got[0]["ts_index"] == kernels.best_split(x)[0] - 1


def test_calendar_is_filled_along_lines(spark):
    rows = [("a", day(0), 10.0), ("a", day(3), 40.0), ("a", day(4), 0.0), ("a", day(1004), 1000.0), ("b", day(9), 5.0)]
    filled = fill_calendar(spark.createDataFrame(rows, "k string, ts_index date, value double"), ["k"])
    got = {(r["k"], r["ts_index"]): (r["value"], r["is_filled"]) for r in filled.collect()}
    assert len(got) == 1005 + 1
    assert [round(got["a", day(i)][0], 9) for i in range(6)] == [10, 20, 30, 40, 0, 1]
    assert [got["a", day(i)][1] for i in range(6)] == [False, True, True, False, False, True]
    assert got["b", day(9)] == (5.0, False)
    plan = filled._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_correlation_equals_numpy(spark):
    rng = np.random.default_rng(5)
    x = {"A": rng.normal(size=50), "B": 1e9 + rng.normal(size=50), "C": np.full(50, 7.5), "D": rng.normal(size=50) * 1e-9}
    rows = [(1, label, i, float(v)) for label, values in x.items() for i, v in enumerate(values) if label != "D" or i < 30] + [(2, "A", 1, 1.0), (2, "B", 1, 2.0)]
    found = correlations(spark.createDataFrame(rows, "source_id long, label string, ts_index int, value double"), ["source_id"])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert len(got) == 7 and got[2, "A", "B"] == (1, None)
    for a, b, n in (("A", "B", 50), ("A", "D", 30), ("B", "D", 30)):
        assert got[1, a, b] == (n, pytest.approx(np.corrcoef(x[a][:n], x[b][:n])[0, 1], abs=1e-6))
    assert [got[1, *pair] for pair in (("A", "C"), ("B", "C"), ("C", "D"))] == [(50, None), (50, None), (30, None)]


def test_events_count_each_member_once(spark):
    flags = {1: [1, 2, 3, 7], 2: [2], 3: [0, 3], 4: [3, 4, 5], 5: [8]}
    rows = [(s, "V", day(d), float(d), float(-d if d == 3 else 1), True) for s, days in flags.items() for d in days]
    rows += [(9, "V", day(2), 0.0, None, False), (9, "W", day(2), 0.0, 1.0, True)]
    flagged = spark.createDataFrame(rows, "source_id long, label string, ts_index date, value double, residual double, is_anomaly boolean")
    got = {(r["source_id"], r["label"], (r["first_day"] - day(0)).days): ((r["last_day"] - day(0)).days, r["n_days"], (r["peak_day"] - day(0)).days, r["n_members"])
           for r in anomaly_events(flagged, "source_id", ["label"]).collect()}
    assert got == {(1, "V", 1): (3, 3, 3, 4), (1, "V", 7): (7, 1, 7, 1), (2, "V", 2): (2, 1, 2, 2), (3, "V", 0): (0, 1, 0, 1),
                   (3, "V", 3): (3, 1, 3, 3), (4, "V", 3): (5, 3, 3, 3), (5, "V", 8): (8, 1, 8, 1), (9, "W", 2): (2, 1, 2, 1)}


def test_a_rerun_replaces_the_table(spark, sf0001):
    first = variable_jobs.anomaly_event_table(spark, sf0001).collect()
    variable_jobs.anomaly_event_table(spark, sf0001)
    assert sorted(StoredTable(spark, table_dir(spark, "anomaly_events", sf0001)).read().collect()) == sorted(first)


def test_incidents_meet_readings_by_source_and_period(spark, sf0001):
    plan = variable_jobs.reported_incident_evidence(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "source_id" in plan and "_period" in plan and "Cartesian" not in plan


def test_means_shuffle_readings_before_they_multiply(spark, sf0001):
    plan = variable_jobs.current_means(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by reading, then by feed and day
