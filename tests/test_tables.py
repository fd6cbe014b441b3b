"""Current readings, stored tables and the series store."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tsscope.operators.current import current_readings, merge_deliveries
from tsscope.plans.quality_jobs import merge_into_current
from tsscope.sources.stored_table import StoredTable
from tsscope.sources.tables import read_table


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _close(a, b):
    if a is None or b is None or isinstance(a, str) or isinstance(b, str):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12) or a == b


def _rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def test_merge_is_order_free_and_idempotent(spark, odd, scratch):
    obs = read_table(spark, odd, "observations")
    whole = _rows(current_readings(obs))
    early = obs.where(F.col("received_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    assert _rows(merge_deliveries(current_readings(early), obs)) == whole
    table = StoredTable(spark, f"{scratch}/current", ["obs_id"])
    merge_into_current(table, early)
    merge_into_current(table, obs)
    assert _rows(table.read()) == whole
    assert _rows(merge_into_current(table, obs)) == whole


def test_stored_table_upsert_and_replace(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t", ["k"])
    assert t.read() is None
    t.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    before = t.read()
    t.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"))
    assert _rows(t.read()) == [(1, "a"), (2, "c"), (3, "d")]
    assert _rows(before) == [(1, "a"), (2, "b")]  # a reader keeps what it began with
    assert _rows(t.replace(spark.createDataFrame([], "k int, v string"))) == _rows(t.read()) == []


def test_upsert_writes_only_its_rows(spark, scratch, monkeypatch):
    t = StoredTable(spark, f"{scratch}/t", ["k"])
    t.replace(spark.range(1000).selectExpr("id AS k", "0 AS v"))
    t.upsert(spark.createDataFrame([(1, 1), (None, 1)], "k long, v int"))
    t.upsert(spark.createDataFrame([(1, 2), (None, 2)], "k long, v int"))
    assert spark.read.parquet(f"{scratch}/t/run-*").count() == 1004
    assert _rows(t.read().where("v > 0")) == [(1, 2), (None, 1), (None, 2)] and t.read().count() == 1002
    monkeypatch.setattr("tsscope.sources.stored_table.MOST_CHANGES", 2)
    assert t.upsert(spark.createDataFrame([(5, 3)], "k long, v int")).count() == 1002
    assert len(t._runs()) == 1 and _rows(t.read().where("v = 3")) == [(5, 3)]


def test_ordered_table_keeps_the_greatest_row(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t", ["k"], ["at"])
    for rows in ([(1, 5, "a"), (2, 5, "a")], [(1, 4, "b"), (2, 6, "b")], [(2, 6, "c")]):
        t.upsert(spark.createDataFrame(rows, "k int, at int, v string"))
    assert _rows(t.read()) == [(1, 5, "a"), (2, 6, "c")]


def test_lost_writes_do_not_count(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t", ["k"])
    t.replace(spark.range(3).withColumnRenamed("id", "k"))
    failing = spark.range(0, 9, 1, 3).selectExpr("if(id = 8, raise_error('lost'), id) AS k")
    with pytest.raises(Exception, match="lost"):
        t.replace(failing)
    assert t.read().count() == 3
