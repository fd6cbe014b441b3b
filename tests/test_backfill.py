"""Exports joined with loaded readings, against the same steps in plain Python."""

import datetime as dt
import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tsscope.plans import backfill_jobs, ingest_jobs
from tsscope.plans.workspace import table_dir
from tsscope.sources.stored_table import StoredTable

NEWEST = """SELECT source_id, ts, COLUMNS('score_var[1-9]') FROM '{}/observations.parquet'
            QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC, file_name DESC) = 1"""


def newest(base):
    return [r for r in duckdb.execute(NEWEST.format(base)).fetchall() if r[1] is not None]


@pytest.fixture(scope="module")
def values(spark, odd):
    """Loaded and exported values by feed, variable and day."""
    codes = {}
    for source, code in duckdb.execute(f"SELECT source_id, source_code FROM '{odd}/sources.parquet'").fetchall():
        codes[code] = min(source, codes.get(code, source))
    rows = [(0, r[0], r[1], r[2:]) for r in newest(odd)]
    for r in ingest_jobs.load_exports(spark, odd).collect():
        source = codes.get((r["file_name"].split("/") + [""] * 3)[2])
        if source is not None and r["ts"] is not None:
            rows.append((1, source, r["ts"], [r[f"score_var{k}"] for k in range(1, 10)]))
    found = defaultdict(lambda: ([], []))
    for exported, source, ts, row in rows:
        for k, v in enumerate(row):
            if v is not None and not math.isnan(v):
                found[source, f"VAR{k + 1}", ts.date()][exported].append(v)
    return found


def test_backfilled_means_equal_plain_python(spark, odd, values):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in backfill_jobs.backfilled_means(spark, odd).collect()}
    expected = {k: (len(a), len(b), sum(a + b) / len(a + b)) for k, (a, b) in values.items()}
    expected = {k: v for k, v in expected.items() if not math.isnan(v[2])}
    assert got.keys() == expected.keys() and any(n for _, n, _ in got.values())
    assert all(got[k][:2] == v[:2] and math.isclose(got[k][2], v[2], rel_tol=1e-9, abs_tol=1e-9) for k, v in expected.items())

    # every rejected line has its reason, and a rerun gives the same tables
    quarantine = lambda: sorted(map(tuple, StoredTable(spark, table_dir(spark, "backfill_quarantine", odd)).read().collect()))
    first = quarantine()
    assert {r[3] for r in first} >= {r["reason"] for r in ingest_jobs.rejected_lines(spark, odd).collect()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in backfill_jobs.backfilled_means(spark, odd).collect()} == got
    assert quarantine() == first


def test_values_are_dealt_by_day_once(spark, odd, monkeypatch):
    """Both steps of the means run where a day's values are, and none before the shuffle."""
    monkeypatch.setattr(StoredTable, "replace", lambda self, rows: rows)
    plan = backfill_jobs.backfilled_means(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(source_id") == 1


def flagged(series):
    """Days outside the fences of the residuals from the centred mean of seven."""
    days = sorted(series)
    x = np.array([series[d] for d in days])
    if len(x) < 7:
        return set()
    residual = x[3:-3] - np.convolve(x, np.ones(7) / 7, "valid")
    q1, q3 = np.quantile(residual, [0.25, 0.75])
    return {d for d, r in zip(days[3:-3], residual) if r < q1 - 3 * (q3 - q1) or r > q3 + 3 * (q3 - q1)}


def test_preview_lists_changed_flags(spark, odd, values):
    before, after = defaultdict(dict), defaultdict(dict)
    for (source, label, day), (a, b) in values.items():
        a, b = ([v for v in x if math.isfinite(v)] for x in (a, b))
        if a:
            before[source, label][day] = sum(a) / len(a)
        if a + b:
            after[source, label][day] = sum(a + b) / len(a + b)
    expected = set()
    for key, series in after.items():
        old, new = flagged(before[key]), flagged(series)
        expected |= {(*key, d, "appears") for d in new - old} | {(*key, d, "vanishes") for d in old - new}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in backfill_jobs.backfill_preview(spark, odd).collect()}
    assert set(got) == expected and expected
    for (source, label, day, _), (old, new) in got.items():
        assert new == pytest.approx(after[source, label][day])
        assert old == pytest.approx(before[source, label].get(day))


def test_flags_read_written_means_only(spark, scratch):
    """An export adds a peak to feed 1 and to rows without a feed; feed 2 has no export."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(30)]
    rows = [(s, "VAR1", d, float(i % 3), False) for s in (1, 2, None) for i, d in enumerate(days)]
    rows += [(s, "VAR1", days[15], 500.0, True) for s in (1, 1, None)]
    values = spark.createDataFrame(rows, "source_id bigint, label string, ts_index date, value double, exported boolean")
    changed = backfill_jobs.changed_flags(values, f"{scratch}/means")
    plan = changed._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" not in plan, "the values are not worked out again"
    assert {(r["source_id"], r["ts_index"], r["change"]) for r in changed.collect()} == {(1, days[15], "appears")}
