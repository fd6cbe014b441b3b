"""Day features of each feed's series, incident labels, and an incident model.

Every source day becomes one row of features computed by Spark (daily
means, counts, the share of readings at or above the alert level, and the
residual from a centred rolling mean); a day is labelled positive when an
operator incident that is not a false alarm covers it.  The model is a
Spark ML pipeline (assembler, scaler, logistic regression), trained and
applied as distributed jobs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsscope.functions.buckets import to_day
from tsscope.functions.predicates import finite
from tsscope.operators import kernels
from tsscope.sources.catalog import Variable
from tsscope.sources.tables import quoted

cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("mean_var1", "residual_var1", "share_above", "mean_var2", "log_rows")


def day_features(observations: DataFrame, alert_level: float = 900.0) -> DataFrame:
    """``(source_id, ts_index, *FEATURES)``, one row per source day with readings."""
    v1, v2 = F.col("score_var1"), F.col("score_var2")
    daily = observations.where(F.col("ts").isNotNull()).groupBy(
        "source_id", to_day(F.col("ts")).alias("ts_index")
    ).agg(
        F.avg(F.when(finite(v1), v1)).alias("mean_var1"),
        (F.count_if(finite(v1) & (v1 >= F.lit(alert_level))) / F.greatest(F.count_if(finite(v1)), F.lit(1)))
        .alias("share_above"),
        F.avg(F.when(finite(v2), v2)).alias("mean_var2"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_rows"),
    )
    w = Window.partitionBy("source_id").orderBy("ts_index").rowsBetween(-3, 3)
    rolled = F.when(F.count("mean_var1").over(w) == 7, F.avg("mean_var1").over(w))
    out = daily.withColumn("residual_var1", F.col("mean_var1") - rolled)
    return out.select("source_id", "ts_index", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES])


def _fences_before(incidents: pa.Table, readings: pa.Table, k: float) -> pa.Table:
    """Fences of the values in ``[_from, starts_at)`` of each incident that has some."""
    times, values = _in_time_order(readings)
    start, stop = (np.searchsorted(times, _micros(incidents[c])) for c in ("_from", "starts_at"))
    some = stop > start
    start, stop, slices = start[some], stop[some], kernels.Slices(values)
    q1, q3 = (slices.quantile(start, stop, p) for p in (0.25, 0.75))
    found = [incidents["incident_id"].filter(pa.array(some)), *map(pa.array, (stop - start, q1 - k * (q3 - q1), q3 + k * (q3 - q1)))]
    return pa.table(found, ["incident_id", "n_before", "lower", "upper"])


def _outside_during(incidents: pa.Table, readings: pa.Table) -> pa.Table:
    """How many values in ``[starts_at, ends_at)`` there are and how many lie outside the fences (none: no values do)."""
    times, values = _in_time_order(readings)
    start = np.searchsorted(times, _micros(incidents["starts_at"]))
    open_end = np.asarray(incidents["ends_at"].is_null())
    stop = np.maximum(start, np.where(open_end, len(times), np.searchsorted(times, _micros(incidents["ends_at"]))))
    lower, upper = (pc.fill_null(incidents[c], rest).to_numpy() for c, rest in (("lower", -np.inf), ("upper", np.inf)))
    slices = kernels.Slices(values)
    inside = slices.count(start, stop, upper, "right") - slices.count(start, stop, lower, "left")
    return pa.table([incidents["incident_id"], pa.array(stop - start), pa.array(stop - start - inside)], ["incident_id", "n", "n_outside"])


def _micros(times: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(times.cast(pa.int64()), 0).to_numpy()


def _in_time_order(readings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    times = _micros(readings["ts"])
    order = np.argsort(times, kind="stable")
    return times[order], readings["value"].to_numpy()[order]


def incident_evidence(
    incidents: DataFrame, readings: DataFrame, variables: list[Variable], days_before: int = 28, k: float = 3.0
) -> DataFrame:
    """Whether the readings during each incident leave the range of the days before it.

    ``readings`` holds one row per reading with ``source_id``, ``ts`` and the variables'
    columns; an incident's label names its variable, whatever its case and outer
    blanks.  Returns one row per incident: ``incident_id, n_before, lower, upper,
    n_during, n_outside`` with interquartile fences (factor ``k``) of the finite values
    before; fences and ``n_outside`` are null when there are none.  An incident without
    end runs to the last reading.

    The values of a variable meet all its incidents at once, by periods of ``days_before``
    days, so a reading is not repeated for each incident that it belongs to.
    """
    def period(t: Column) -> Column:
        return F.floor(F.unix_date(to_day(t)) / days_before)

    series = ["source_id", "_label", "_group"]
    known = incidents.select("incident_id", "source_id", "starts_at", "ends_at", F.upper(F.trim("label")).alias("_label")).where(
        F.col("_label").isin([v.label.strip().upper() for v in variables]))
    value = F.coalesce(*[F.when(F.col("_label") == v.label.strip().upper(), F.col(quoted(v.column_name)).cast("double")) for v in variables])
    dated = readings.withColumn("_period", period(F.col("ts")))

    def judged(wanted: DataFrame, periods: Column, judge: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``judge`` for the incidents of each group with the values of its ``periods``."""
        groups = wanted.select(*series, F.explode(periods).alias("_period")).groupBy("source_id", "_period").agg(
            F.collect_set(F.struct("_label", "_group")).alias("_groups"))
        met = dated.join(groups, ["source_id", "_period"]).withColumn("_g", F.explode("_groups")).select("*", "_g.*")
        values = met.select(*series, "ts", value.alias("value")).where(finite(F.col("value")))
        return wanted.groupBy(*series).cogroup(values.groupBy(*series)).applyInArrow(judge, schema)

    started = period(F.col("starts_at"))
    fences = judged(
        known.withColumn("_from", F.col("starts_at") - F.make_dt_interval(F.lit(days_before))).withColumn("_group", started),
        F.array(F.col("_group") - 1, F.col("_group")), lambda i, r: _fences_before(i, r, k),
        "incident_id long, n_before long, lower double, upper double")
    end = F.coalesce(F.col("ends_at"), readings.agg(F.max("ts")).scalar())
    lasting = known.join(fences, "incident_id", "left").withColumn("_group", F.explode(F.sequence(started, F.greatest(started, period(end)))))
    during = judged(lasting, F.array("_group"), _outside_during, "incident_id long, n long, n_outside long").groupBy("incident_id").agg(
        F.sum("n").alias("n_during"), F.sum("n_outside").alias("_outside"))
    found = incidents.select("incident_id").join(fences, "incident_id", "left").join(during, "incident_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return found.select(
        "incident_id", count("n_before").alias("n_before"), "lower", "upper", count("n_during").alias("n_during"),
        F.when(F.col("n_before") > 0, count("_outside")).alias("n_outside"))


def incident_days(incidents: DataFrame, series: DataFrame) -> DataFrame:
    """``(source_id, ts_index, incident_id)`` for every series day an incident covers.

    An incident covers day d when [starts_at, ends_at) overlaps [d, d + 1 day);
    an open end runs to the end of time.  Incidents are expanded into days
    inside their source's series span only, then matched by an equi-join.
    """
    span = series.groupBy("source_id").agg(F.min("ts_index").alias("_lo"), F.max("ts_index").alias("_hi"))
    inc = incidents.join(span, "source_id")
    first = F.greatest(to_day(F.col("starts_at")), F.col("_lo"))
    # last day d with d < ends_at: the day before ends_at when it falls on midnight
    end_day = to_day(F.col("ends_at"))
    last_open = F.when(F.col("ends_at") == end_day.cast("timestamp_ntz"), F.date_sub(end_day, 1)).otherwise(end_day)
    last = F.least(F.coalesce(last_open, F.col("_hi")), F.col("_hi"))
    valid = F.col("ends_at").isNull() | (F.col("ends_at") > F.col("starts_at"))
    days = inc.where(valid & (first <= last)).select(
        "source_id", "incident_id", F.explode(F.sequence(first, last)).alias("ts_index")
    )
    return days.join(series.select("source_id", "ts_index"), ["source_id", "ts_index"])


def label_days(days: DataFrame, incidents: DataFrame) -> DataFrame:
    """Adds ``label`` (1.0 when a counted incident of the source covers the day)."""
    counted = incidents.where(F.col("kind") != F.lit("false_alarm")).select(
        "incident_id", "source_id", "starts_at", "ends_at"
    )
    covered = incident_days(counted, days.select("source_id", "ts_index")).select(
        "source_id", "ts_index"
    ).distinct().withColumn("_pos", F.lit(1.0))
    return days.join(covered, ["source_id", "ts_index"], "left").withColumn(
        "label", F.coalesce(F.col("_pos"), F.lit(0.0))
    ).drop("_pos")


def incident_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=False),
    ])


def score(model: PipelineModel, days: DataFrame) -> DataFrame:
    """Days with ``probability`` of an incident."""
    scored = model.transform(days)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).drop(
        "_raw", "features", "rawPrediction", "prediction"
    )
