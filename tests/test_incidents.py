import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tsscope.operators.incidents import FEATURES, incident_days, incident_evidence, incident_pipeline, label_days, score
from tsscope.operators.kernels import Slices
from tsscope.sources.catalog import Variable


def test_incident_days_cover_half_open_periods(spark):
    days = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in range(1, 11)], "source_id bigint, ts_index date")
    inc = spark.createDataFrame(
        [
            (1, 1, dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 4, 0)),  # covers 2 and 3, not 4
            (2, 1, dt.datetime(2024, 1, 8, 0), None),  # open-ended: 8, 9, 10
            (3, 1, dt.datetime(2024, 1, 6, 5), dt.datetime(2024, 1, 6, 5)),  # empty period
        ],
        "incident_id bigint, source_id bigint, starts_at timestamp_ntz, ends_at timestamp_ntz",
    )
    got = sorted((r["incident_id"], r["ts_index"].day) for r in incident_days(inc, days).collect())
    assert got == [(1, 2), (1, 3), (2, 8), (2, 9), (2, 10)]


def test_model_separates_planted_incidents_on_held_out_days(spark):
    # made-up source days: incidents happen on days with a large residual
    rng = random.Random(4)
    rows = []
    for i in range(600):
        pos = i % 10 == 0
        residual = rng.gauss(40.0 if pos else 0.0, 8.0)
        rows.append((1, dt.date(2023, 1, 1) + dt.timedelta(days=i), rng.gauss(600, 30), residual,
                     rng.random() * 0.1, rng.gauss(80, 10), rng.gauss(2, 0.3), 1.0 if pos else 0.0))
    df = spark.createDataFrame(rows, "source_id bigint, ts_index date, " + ", ".join(f"{c} double" for c in FEATURES)
                               + ", label double")
    train, test = df.randomSplit([0.7, 0.3], seed=3)
    model = incident_pipeline().fit(train)
    scored = score(model, test).collect()
    correct = sum((r["probability"] > 0.5) == (r["label"] == 1.0) for r in scored)
    assert correct / len(scored) > 0.95


def test_label_days_ignores_false_alarms(spark):
    days = spark.createDataFrame([(1, dt.date(2024, 1, 1), *([0.0] * len(FEATURES)))],
                                 "source_id bigint, ts_index date, " + ", ".join(f"{c} double" for c in FEATURES))
    inc = spark.createDataFrame(
        [(1, 1, "VAR1", "false_alarm", dt.datetime(2024, 1, 1), None)],
        "incident_id bigint, source_id bigint, label string, kind string, starts_at timestamp_ntz, ends_at timestamp_ntz",
    )
    assert label_days(days, inc).select(F.sum("label")).first()[0] == 0.0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 100])
def test_slices_are_judged_like_single_ones(n):
    rng = np.random.default_rng(n)
    values = rng.integers(-5, 6, n).astype(float)
    a, b = np.sort(rng.integers(0, n + 1, (2, 40)), axis=0)
    limit = np.append(rng.integers(-6, 7, 38), [np.inf, -np.inf])
    slices = Slices(values)
    assert slices.count(a, b, limit, "left").tolist() == [(values[i:j] < x).sum() for i, j, x in zip(a, b, limit)]
    assert slices.count(a, b, limit, "right").tolist() == [(values[i:j] <= x).sum() for i, j, x in zip(a, b, limit)]
    a, b = a[b > a], b[b > a]
    assert slices.quantile(a, b, 0.25) == pytest.approx([np.quantile(values[i:j], 0.25) for i, j in zip(a, b)])


def test_evidence_of_overlapping_incidents(spark):
    # made-up feed: a value every 6 hours, with every ninth far out; incidents overlap, and some have no end
    rng, start = random.Random(2), dt.datetime(2024, 1, 1)
    readings = [(1, start + dt.timedelta(hours=6 * i), 500.0 if i % 9 == 0 else rng.gauss(0, 1)) for i in range(600)]
    incidents = [(i, 1, " a", start + dt.timedelta(days=rng.randrange(-3, 150), hours=1), rng.choice([None, 2, 40])) for i in range(60)]
    incidents = [(*row[:4], row[4] and row[3] + dt.timedelta(days=row[4])) for row in incidents] + [(99, 1, "B", start, None)]
    got = {r[0]: tuple(r)[1:] for r in incident_evidence(
        spark.createDataFrame(incidents, "incident_id long, source_id long, label string, starts_at timestamp_ntz, ends_at timestamp_ntz"),
        spark.createDataFrame(readings, "source_id long, ts timestamp_ntz, a double"), [Variable("A", "a", 0.0, 0.0, True)]).collect()}
    assert len(got) == 61 and got[99] == (0, None, None, 0, None)
    for i, _, _, first, last in incidents[:-1]:
        before = [v for _, t, v in readings if first - dt.timedelta(days=28) <= t < first]
        during = [v for _, t, v in readings if first <= t and (last is None or t < last)]
        if before:
            q1, q3 = np.quantile(before, [0.25, 0.75])
            lower, upper = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            assert got[i] == (len(before), pytest.approx(lower), pytest.approx(upper), len(during), sum(v < lower or v > upper for v in during))
        else:
            assert got[i] == (0, None, None, len(during), None)
