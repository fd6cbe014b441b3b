"""Delivery reports on the odd tables: counts add up and match a direct reading."""

import math

import pyarrow.parquet as pq

from tsscope.plans import quality_jobs


def test_quality_counts_add_up(spark, odd):
    rows = quality_jobs.observation_quality(spark, odd).collect()
    assert rows
    for r in rows:
        assert r["n_usable"] + r["n_null"] + r["n_nan"] == r["n_rows"]
        assert r["n_inf"] <= r["n_usable"]


def test_redelivery_report_by_hand(spark, odd):
    table = pq.read_table(f"{odd}/observations.parquet").to_pylist()
    expected = {}
    for r in table:
        key = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r.values())
        e = expected.setdefault(r["source_id"], {"rows": 0, "distinct": set(), "ids": {}})
        e["rows"] += 1
        e["distinct"].add(key)
        e["ids"].setdefault(r["obs_id"], set()).add(key)
    got = {r["source_id"]: r for r in quality_jobs.delivery_repeats(spark, odd).collect()}
    assert set(got) == set(expected)
    for s, e in expected.items():
        g = got[s]
        assert g["n_rows"] == e["rows"]
        assert g["n_readings"] == len(e["ids"])
        assert g["n_exact_repeats"] == e["rows"] - len(e["distinct"])
        assert g["n_corrected"] == sum(1 for v in e["ids"].values() if len(v) >= 2)


def test_gaps_are_inside_spans_and_empty(spark, odd):
    table = pq.read_table(f"{odd}/observations.parquet", columns=["source_id", "ts"]).to_pylist()
    days = {}
    for r in table:
        if r["ts"] is not None:
            days.setdefault(r["source_id"], set()).add(r["ts"].date())
    for r in quality_jobs.missing_days(spark, odd).collect():
        have = days[r["source_id"]]
        assert min(have) < r["day"] < max(have) and r["day"] not in have
