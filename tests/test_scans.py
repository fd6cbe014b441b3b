"""Nightly scans against a per-series run of the same kernels on DuckDB-built series."""

import math

import numpy as np

from tests.compare import duckdb_rows
from tsscope.operators import kernels
from tsscope.plans import scan_jobs

DAILY_ALL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) AS rn FROM observations)
  WHERE rn = 1 AND ts IS NOT NULL),
long AS (
  SELECT source_id, ts, label, value FROM (
    UNPIVOT (SELECT source_id, ts, score_var1 AS VAR1, score_var2 AS VAR2, score_var3 AS VAR3, score_var4 AS VAR4,
                    score_var5 AS VAR5, score_var6 AS VAR6, score_var7 AS VAR7, score_var8 AS VAR8, score_var9 AS VAR9
             FROM cur)
    ON VAR1, VAR2, VAR3, VAR4, VAR5, VAR6, VAR7, VAR8, VAR9 INTO NAME label VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value) AND abs(value) < 'Infinity'::DOUBLE)
SELECT source_id, label, CAST(ts AS DATE) AS d,
       CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS v FROM long GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def test_changepoint_scan_matches_kernel(spark, odd):
    _, rows = duckdb_rows(odd, DAILY_ALL)
    series = {}
    for s, label, d, v in rows:
        series.setdefault((s, label), []).append((d, v))
    expected = set()
    for (s, label), pts in series.items():
        days = [d for d, _ in pts]
        for split, t, _ in kernels.sequential_changes(np.array([v for _, v in pts])):
            expected.add((s, label, days[split], days[t]))
    got = {(r["source_id"], r["label"], r["ts_index"], r["detected_at"])
           for r in scan_jobs.changepoint_scan(spark, odd).collect()}
    assert got == expected


def test_anomaly_scan_is_consistent(spark, sf0001):
    rows = scan_jobs.anomaly_scan(spark, sf0001).collect()
    assert rows
    for r in rows:
        if r["trend"] is None:
            assert r["is_anomaly"] is False
            continue
        assert math.isclose(r["season"] + r["trend"] + r["remainder"], r["observed"], rel_tol=1e-9, abs_tol=1e-6)
        assert r["is_anomaly"] == (r["remainder"] < r["lower"] or r["remainder"] > r["upper"])


DAILY_VAR1 = """
SELECT source_id, CAST(ts AS DATE) AS d, CAST(sum(CAST(score_var1 AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS v
FROM observations
WHERE ts IS NOT NULL AND score_var1 IS NOT NULL AND NOT isnan(score_var1) AND abs(score_var1) < 'Infinity'::DOUBLE
GROUP BY 1, 2 ORDER BY 1, 2
"""


def test_daily_change_points_match_kernel(spark, sf001):
    from tsscope.plans import stats_jobs

    _, rows = duckdb_rows(sf001, DAILY_VAR1)
    series = {}
    for s, d, v in rows:
        series.setdefault(s, []).append((d, v))
    expected = set()
    for s, pts in series.items():
        days = [d for d, _ in pts]
        for split, t, z in kernels.sequential_changes(np.array([v for _, v in pts])):
            expected.add((s, days[split], days[t], round(z, 9)))
    got = {(r["source_id"], r["ts_index"], r["detected_at"], round(r["statistic"], 9))
           for r in stats_jobs.daily_change_points(spark, sf001).collect()}
    assert got == expected
