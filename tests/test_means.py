"""Means that don't depend on row order and keep the digits of values of any size."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tsscope.functions.aggregates import stable_means
from tsscope.operators.changepoints import change_points


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, value double")


def test_means_equal_exact_fractions(spark):
    rng = random.Random(2)
    made = {f"{lo}..{hi}": [rng.choice((-1, 1)) * rng.random() * 10.0 ** rng.uniform(lo, hi) for _ in range(200)]
            for lo, hi in ((-1, 3), (-12, -9), (-300, -290), (19, 21), (290, 300), (-20, 20))}
    made |= {"zero": [0.0, -0.0], "small": [3e-11, 4e-11], "largest": [1.7e308, 1.7e308], "one": [0.1]}
    got = {r["k"]: r for r in stable_means(frame(spark, [(k, v) for k, vs in made.items() for v in vs]), ["k"]).collect()}
    for k, values in made.items():
        assert got[k]["n"] == len(values)
        exact = float(sum(map(Fraction, values)) / len(values))
        largest = max(map(abs, values))
        assert math.isclose(got[k]["value"], exact, rel_tol=1e-14, abs_tol=largest * 1e-15), k


def test_infinite_values_decide_the_mean(spark):
    inf = math.inf
    rows = [("up", inf), ("up", 1.0), ("down", -inf), ("both", inf), ("both", -inf)]
    got = {r["k"]: r["value"] for r in stable_means(frame(spark, rows), ["k"]).collect()}
    assert got["up"] == inf and got["down"] == -inf and math.isnan(got["both"])


def test_parts_have_their_own_means(spark):
    rows = frame(spark, [("a", 1.0), ("a", 2.0), ("a", 6.0), ("b", 1.0)])
    got = stable_means(rows, ["k"], parts={"low": F.col("value") < 3, "high": F.col("value") > 1}).orderBy("k").collect()
    assert [tuple(r) for r in got] == [("a", 2, 1.5, 2, 4.0), ("b", 1, 1.0, 0, None)]
    tenths = frame(spark, [("a", i / 10) for i in range(1, 101)])
    split = stable_means(tenths, ["k"], parts={"all": F.lit(True), "some": F.col("value") > 5}).collect()[0]
    assert split["value_all"] == stable_means(tenths, ["k"]).collect()[0]["value"] == 5.05


@pytest.mark.parametrize("scale", [1e-12, 1.0, 1e20])
def test_change_points_do_not_depend_on_scale_or_order(spark, scale):
    rng = random.Random(5)
    rows = [(day, (round(rng.gauss(10 + 5 * (day > 40), 2), 3)) * scale) for day in range(80) for _ in range(20)]
    rng.shuffle(rows)
    found = []
    for parts in (1, 7):
        readings = spark.createDataFrame(rows, "ts_index int, value double").repartition(parts).withColumn("k", F.lit("a"))
        means = stable_means(readings, ["k", "ts_index"])
        found.append((sorted(map(tuple, means.collect())), [tuple(r) for r in change_points(means, ["k"]).collect()]))
    assert found[0] == found[1]
    assert [r[1:3] for r in found[0][1]] == [(40, 44)]
