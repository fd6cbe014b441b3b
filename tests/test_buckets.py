import datetime as dt

from pyspark.sql import functions as F

from tsscope.functions.buckets import (
    day_from_text,
    iso_week_start,
    month_key,
    month_to_day,
    week_key,
    week_to_day,
)

D = dt.date


def test_calendar_edges(spark):
    days = [D(2018, 1, 1), D(2018, 12, 31), D(2020, 2, 29), D(2020, 12, 31), D(2021, 1, 1), D(2021, 1, 4), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    wk = week_key(F.col("d"))
    mk = month_key(F.col("d"))
    rows = df.select(
        "d", wk.alias("w"), week_to_day(wk).alias("wd"), iso_week_start(F.col("d")).alias("iso"),
        mk.alias("m"), month_to_day(mk).alias("md"),
    ).collect()
    got = {r["d"]: (r["w"], r["wd"], r["iso"], r["m"], r["md"]) for r in rows}
    assert got[D(2018, 1, 1)] == ("2018-01", D(2018, 1, 8), D(2018, 1, 1), "2018-01", D(2018, 1, 1))
    assert got[D(2018, 12, 31)] == ("2018-01", D(2018, 1, 8), D(2018, 12, 31), "2018-12", D(2018, 12, 1))
    assert got[D(2020, 2, 29)] == ("2020-09", D(2020, 3, 4), D(2020, 2, 24), "2020-02", D(2020, 2, 1))
    assert got[D(2020, 12, 31)] == ("2020-53", D(2021, 1, 6), D(2020, 12, 28), "2020-12", D(2020, 12, 1))
    assert got[D(2021, 1, 1)] == ("2021-53", D(2022, 1, 7), D(2020, 12, 28), "2021-01", D(2021, 1, 1))
    assert got[D(2021, 1, 4)] == ("2021-01", D(2021, 1, 8), D(2021, 1, 4), "2021-01", D(2021, 1, 1))
    assert got[None] == (None, None, None, None, None)


def test_week_key_matches_strftime_for_every_day(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2015-01-01', DATE'2030-12-31')) AS d")
    rows = df.select("d", week_key(F.col("d")).alias("w"), iso_week_start(F.col("d")).alias("iso")).collect()
    for r in rows:
        assert r["w"] == r["d"].strftime("%Y-%V")
        assert r["iso"] == r["d"] - dt.timedelta(days=r["d"].weekday())


def test_day_from_text(spark):
    texts = ["2024-01-02 10:00:00", "2024-1-2", "junk", "2024", "2024-02-30", "02/01/2024", "", None, "2024-12-31T23:59:59.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", day_from_text(F.col("t")).alias("d")).collect())
    assert got["2024-01-02 10:00:00"] == D(2024, 1, 2)
    assert got["2024-1-2"] == D(2024, 1, 2)
    assert got["2024-12-31T23:59:59.5"] == D(2024, 12, 31)
    for bad in ("junk", "2024", "2024-02-30", "02/01/2024", "", None):
        assert got[bad] is None
