import datetime as dt
import math

import numpy as np

from tsscope.operators import kernels
from tsscope.operators.changepoints import (
    annotate,
    best_split,
    change_points,
    false_alarm_thresholds,
    segment_summary,
    watch,
)


def _series(spark, values, key="s"):
    rows = [(key, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ts_index date, value double")


def test_best_split(spark):
    got = best_split(_series(spark, [1, 3, 2, 4, 11, 13, 12, 14]), ["series_id"]).collect()[0]
    assert got["position"] == 4 and math.isclose(got["statistic"], 2.309401, rel_tol=1e-6)
    assert got["is_change"] is False
    const = best_split(_series(spark, [5] * 10), ["series_id"]).collect()[0]
    assert const["statistic"] == 0.0
    assert best_split(_series(spark, [1, 2, 3]), ["series_id"]).count() == 0


def test_best_split_matches_kernel(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=40) + np.r_[np.zeros(25), np.ones(15)], 1)
    k, z = kernels.best_split(x)
    got = best_split(_series(spark, x), ["series_id"]).collect()[0]
    assert got["position"] == k and math.isclose(got["statistic"], z, rel_tol=1e-12)


def day(i):
    return dt.date(2024, 1, 1) + dt.timedelta(days=i - 1)


def _shifted():
    x = np.array(([0, 2, 1] * 30)[:90], dtype=float)
    x[30:60] += 10
    return x


def test_sequential_kernel():
    found = kernels.sequential_changes(_shifted())
    assert [(s + 1, t + 1) for s, t, _ in found] == [(30, 34), (60, 64)]
    assert all(math.isclose(z, 3.207135, rel_tol=1e-6) for _, _, z in found)
    assert kernels.sequential_changes(np.array(([0, 2, 1] * 30)[:90], dtype=float)) == []


def test_sequential_operator_and_annotation(spark):
    s = _series(spark, _shifted()).unionByName(_series(spark, ([0, 2, 1] * 30)[:90], "flat"))
    changes = change_points(s, ["series_id"])
    got = sorted((r["series_id"], r["ts_index"], r["detected_at"]) for r in changes.collect())
    assert got == [("s", day(30), day(34)), ("s", day(60), day(64))]
    ann = annotate(s, changes, ["series_id"])
    seg = segment_summary(ann, ["series_id"]).orderBy("series_id", "segment_id").collect()
    assert [(r["series_id"], r["segment_id"], r["n_days"]) for r in seg] == [
        ("flat", 0, 90), ("s", 0, 30), ("s", 1, 30), ("s", 2, 30)]
    marks = [r for r in ann.collect() if r["is_change"]]
    assert sorted(r["ts_index"] for r in marks) == [day(30), day(60)]


def test_series_of_any_length_is_scanned():
    x = np.concatenate([np.tile([1.0, 3.0, 2.0, 2.0], 5_200), np.full(60, 9.0)])
    found = kernels.sequential_changes(x, threshold=5.0, startup=20)
    assert found and found[-1][0] == 4 * 5_200 - 1


def test_updated_ranks_equal_ranks_from_scratch():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.integers(0, 6, 80), rng.integers(4, 9, 80)]).astype(float)
    a, t, expected = 0, 19, []
    while t < len(x):
        k, z = kernels.best_split(x[a : t + 1])
        if z > 3.2:
            expected.append((a + k - 1, t, z))
            a += k
            t = max(t + 1, a + 19)
        else:
            t += 1
    assert kernels.sequential_changes(x) == expected


def test_points_are_scored_many_at_once(monkeypatch):
    blocks, of_block = [], kernels._block_scales
    monkeypatch.setattr(kernels, "_block_scales", lambda block: blocks.append(block) or of_block(block))
    x = np.random.default_rng(5).permutation(300).astype(float)
    found = list(kernels.scored_points(x, lambda n: 99.0, 20))
    assert len(found) == 281 and len(blocks) <= 300 // kernels.BLOCK + 1
    assert all((a, z) == (k - 1, best) for t, _, a, z, _ in found for k, best in [kernels.best_split(x[: t + 1])])


def test_false_alarms_match_the_chosen_rate(spark):
    thresholds = false_alarm_thresholds(spark, rate=1 / 500, longest=150)
    assert len(thresholds) == 131
    fresh = kernels.random_statistics(np.random.default_rng(99_999), 20_000, 150, 20)
    alarmed = np.maximum.accumulate(fresh > thresholds, axis=1).mean(axis=0)
    expected = 1 - 0.998 ** np.arange(1, 132)
    assert (np.abs(alarmed - expected) < 0.002 + expected / 10).all()


def test_watch_scores_every_point_and_finds_the_same_changes(spark):
    series = _series(spark, _shifted(), "a").unionByName(_series(spark, [1.0] * 5, "short"))
    watched = watch(series, ["series_id"], [3.2] * 10).orderBy("series_id", "ts_index").collect()
    assert len(watched) == 95 and all(r["n"] is None and not r["is_alarm"] for r in watched[90:])
    alarms = {(r["changed_after"], r["ts_index"], r["statistic"]) for r in watched if r["is_alarm"]}
    changes = change_points(series, ["series_id"]).collect()
    assert alarms == {(r["ts_index"], r["detected_at"], r["statistic"]) for r in changes} and len(alarms) == 2
    assert [r["n"] for r in watched[:34]] == [None] * 19 + list(range(20, 35))
    assert [r["n"] for r in watched[34:51]] == [None] * 15 + [20, 21]
