"""Change points by the Mann-Whitney rank statistic.

For a series of n points ranked with mid-ranks, S(k) is the rank sum of the
first k points and, for 2 <= k <= n - 2,
``z(k) = |S(k) - k(n+1)/2| / sqrt(k(n-k)(n+1)/12)`` (no tie correction).

* :func:`best_split` - the single best split of each series, with windows.
* :func:`split_significance` - how often chance alone gives a split as good.
* :func:`change_points` - successive changes, restarting after each one
  (a NumPy kernel per series, after Spark has bucketed the readings).
* :func:`false_alarm_thresholds`, :func:`watch` - the same at a chosen rate of
  false alarms, with the score of every point.
* :func:`annotate` - ``is_change`` and ``segment_id`` on every series row.
* :func:`segment_summary` - span, length and mean level of each segment.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsscope.operators import kernels
from tsscope.sources.tables import quoted

cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_THRESHOLD = 3.2  # working default, not calibrated to a false-alarm rate
DEFAULT_STARTUP = 20
ORDERINGS = 40_000  # random orders behind a probability; its standard error is at most 0.0025


def best_split(series: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Best single split per series: ``(*by, ts_index, position, statistic, is_change)``.

    ``ts_index`` and ``position`` (1-based) name the last point before the
    change; the earliest split wins a tie.  Series with fewer than 4 points
    give no row.
    """
    keys = [quoted(b) for b in by]
    in_time = Window.partitionBy(*keys).orderBy("ts_index")
    by_value = Window.partitionBy(*keys).orderBy("value")
    ties = Window.partitionBy(*keys, "value")
    whole = Window.partitionBy(*keys)
    ranked = series.select(
        *keys, "ts_index", "value",
        F.row_number().over(in_time).alias("k"),
        F.count(F.lit(1)).over(whole).alias("n"),
        (F.rank().over(by_value) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).alias("_mid"),
    )
    cum = ranked.withColumn(
        "_s", F.sum("_mid").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    k = F.col("k").cast("double")
    n = F.col("n").cast("double")
    z = F.abs(F.col("_s") - k * (n + 1) / 2.0) / F.sqrt(k * (n - k) * (n + 1) / 12.0)
    scored = cum.where((F.col("n") >= 4) & (F.col("k") >= 2) & (F.col("k") <= F.col("n") - 2)).withColumn("_z", z)
    best = scored.groupBy(*keys).agg(
        F.min_by(F.struct("ts_index", "k", "_z"), F.struct((-F.col("_z")).alias("a"), F.col("k").alias("b"))).alias("_b")
    )
    return best.select(
        *keys,
        F.col("_b.ts_index").alias("ts_index"),
        F.col("_b.k").cast("int").alias("position"),
        F.col("_b._z").alias("statistic"),
        (F.col("_b._z") > F.lit(float(threshold))).alias("is_change"),
    )


def _chance(ties: list[int]) -> list[dict]:
    """How often the best split of a randomly ordered series reaches a statistic.

    ``ties`` counts the equal values of each rank.  Returns the points at which the
    share of orders with at least that statistic falls by a thousandth or more.
    """
    last = np.cumsum(ties)
    ranks = np.repeat(last - (np.array(ties) - 1) / 2.0, ties)
    n = len(ranks)
    k = np.arange(2, n - 1, dtype=float)
    rng = np.random.default_rng(zlib.crc32(last.tobytes()))
    best = []
    for start in range(0, ORDERINGS, step := max(1, 2_000_000 // n)):
        orders = rng.permuted(np.tile(ranks, (min(step, ORDERINGS - start), 1)), axis=1)
        s = np.cumsum(orders, axis=1)[:, 1 : n - 2]
        best.append((np.abs(s - k * (n + 1) / 2.0) / np.sqrt(k * (n - k) * (n + 1) / 12.0)).max(axis=1))
    statistic, times = np.unique(np.concatenate(best), return_counts=True)
    share = times[::-1].cumsum()[::-1] / ORDERINGS
    falls = np.diff(np.floor(share * 1000), append=-1) != 0
    return [{"statistic": float(z), "share": float(p)} for z, p in zip(statistic[falls], share[falls])]


def split_significance(series: DataFrame, by: Sequence[str], level: float = 0.05) -> DataFrame:
    """Best split of each series with the probability of one as good under random order.

    Returns ``(*by, n, ts_index, statistic, p_value, is_change)``; ``p_value`` is the
    share of all orders of the series' values whose statistic is at least its own,
    and ``is_change`` says whether it is below ``level``.  Only ranks matter, so series
    of the same length and ties share one simulated distribution.  ``series`` holds
    one finite value per key and ``ts_index``; series with fewer than 4 give no row.
    """
    spark = series.sparkSession
    keys = [quoted(b) for b in by]
    equal = series.groupBy(*keys, "value").agg(F.count("*").cast("int").alias("times"))
    ties = equal.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("value", "times"))), lambda v: v["times"]).alias("_ties"))
    ties = ties.withColumn("n", F.aggregate("_ties", F.lit(0), lambda n, t: n + t)).where("n >= 4")

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = pa.array(map(_chance, batch[0].to_pylist()), pa.list_(pa.struct([("statistic", pa.float64()), ("share", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch[0], points], ["_ties", "_chance"])

    # few but costly rows: dealt out over all tasks
    patterns = ties.select("_ties").distinct().repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "_ties")
    chance = patterns.mapInArrow(simulate, "_ties array<int>, _chance array<struct<statistic: double, share: double>>")
    reached = F.filter("_chance", lambda p: p["statistic"] >= F.col("statistic") - 1e-9)
    found = best_split(series, by).drop("is_change").join(ties, list(by)).join(chance, "_ties")
    found = found.withColumn("p_value", F.coalesce(F.get(reached, F.lit(0))["share"], F.lit(0.0)))
    return found.select(*keys, "n", "ts_index", "statistic", "p_value", (F.col("p_value") < level).alias("is_change"))


def _changes_frame(pdf: pd.DataFrame, keys: list[str], threshold: float, startup: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ts_index")
    days = pdf["ts_index"].to_numpy()
    found = kernels.sequential_changes(pdf["value"].to_numpy(dtype=float), threshold, startup)
    out = pd.DataFrame({k: pd.Series([pdf[k].iloc[0]] * len(found), dtype=object) for k in keys})
    out["ts_index"] = pd.Series([days[s] for s, _, _ in found], dtype=object)
    out["detected_at"] = pd.Series([days[t] for _, t, _ in found], dtype=object)
    out["statistic"] = pd.Series([z for _, _, z in found], dtype=float)
    return out


def change_points(
    series: DataFrame,
    by: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    startup: int = DEFAULT_STARTUP,
) -> DataFrame:
    """Successive change points per series: ``(*by, ts_index, detected_at, statistic)``.

    Non-finite values are left out.  ``ts_index`` is the last point before the
    change and ``detected_at`` the point at which it was seen.  Each series
    runs in one Python worker (series are bucketed, so they are short); the
    series themselves are spread over all tasks.
    """
    keys = list(by)
    clean = series.where(F.col("value").isNotNull() & ~F.isnan("value")
                         & (F.abs(F.col("value")) != F.lit(float("inf"))))
    idx_type = series.schema["ts_index"].dataType
    schema = T.StructType(
        [T.StructField(k, series.schema[k].dataType, True) for k in keys]
        + [
            T.StructField("ts_index", idx_type, True),
            T.StructField("detected_at", idx_type, True),
            T.StructField("statistic", T.DoubleType(), True),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _changes_frame(pdf, keys, threshold, startup)

    return clean.select(*keys, "ts_index", F.col("value").cast("double").alias("value")).groupBy(
        *keys
    ).applyInPandas(run, schema)


def false_alarm_thresholds(
    spark: SparkSession, rate: float, longest: int, startup: int = DEFAULT_STARTUP, series: int = 20_480
) -> list[float]:
    """Thresholds by length watched at which random series raise false alarms at a fixed rate.

    Entry i belongs to ``startup + i`` points, up to ``longest``.  Among series without
    an alarm so far, a share ``rate`` raises one at each length.  Spark simulates
    ``series`` random series, and their number bounds what comes back; since only
    ranks matter, the thresholds hold for values of any distribution without ties.
    """
    block = 256

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch[0].to_pylist():
                found = kernels.random_statistics(np.random.default_rng(seed), block, longest, startup)
                yield pa.RecordBatch.from_arrays([pa.array([(found * 5000).astype("<u2").tobytes()])], ["found"])

    blocks = -(-series // block)
    rows = spark.range(0, blocks, 1, blocks).mapInArrow(simulate, "found binary").collect()
    statistics = np.concatenate([np.frombuffer(r["found"], "<u2").reshape(block, -1) for r in rows]) / 5000.0
    quiet, due, thresholds = statistics, 0.0, []
    for i in range(statistics.shape[1]):
        due += rate * len(quiet)
        alarms = int(due)
        due -= alarms
        in_order = np.sort(quiet[:, i])[::-1]
        thresholds.append(float(in_order[max(alarms - 1, 0) : alarms + 1].mean()))
        quiet = quiet[quiet[:, i] <= thresholds[-1]] if alarms else quiet
    return thresholds


def watch(series: DataFrame, by: Sequence[str], thresholds: list[float], startup: int = DEFAULT_STARTUP) -> DataFrame:
    """Every point of each series with the score of the segment watched when it came.

    Works like :func:`change_points` with a threshold for each number of points
    watched (``thresholds`` as from :func:`false_alarm_thresholds`; longer segments
    use the last).  Returns ``(*by, ts_index, n, statistic, threshold, is_alarm,
    changed_after)``; the score is null for points that complete no segment of
    ``startup`` points, and ``changed_after`` names the last point before the change.
    """
    keys = list(by)
    index = series.schema["ts_index"]
    schema = T.StructType([
        *[series.schema[k] for k in keys], index, T.StructField("n", T.IntegerType()), T.StructField("statistic", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()), T.StructField("is_alarm", T.BooleanType()), T.StructField("changed_after", index.dataType)])

    def threshold(n: int) -> float:
        return thresholds[min(n - startup, len(thresholds) - 1)]

    def run(points: pa.Table) -> pa.Table:
        points = points.sort_by("ts_index")
        rows = [(None, None, None, False, None)] * len(points)
        for t, n, split, z, alarm in kernels.scored_points(points["value"].to_numpy(), threshold, startup):
            rows[t] = n, z, threshold(n), alarm, points["ts_index"][split].as_py() if alarm else None
        types = [pa.int32(), pa.float64(), pa.float64(), pa.bool_(), points.schema.field("ts_index").type]
        found = points.drop_columns("value")
        for name, kind, column in zip(schema.names[-5:], types, zip(*rows)):
            found = found.append_column(name, pa.array(column, kind))
        return found

    return series.select(*[quoted(k) for k in keys], "ts_index", F.col("value").cast("double")).groupBy(*[quoted(k) for k in keys]).applyInArrow(run, schema)


def annotate(series: DataFrame, changes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every series row with ``is_change`` and ``segment_id``.

    ``segment_id`` starts at 0 and counts the changes strictly before the row.
    """
    keys = [quoted(b) for b in by]
    marks = changes.select(*keys, "ts_index").distinct().withColumn("_mark", F.lit(True))
    joined = series.join(marks, [*by, "ts_index"], "left")
    is_change = F.coalesce(F.col("_mark"), F.lit(False))
    before = Window.partitionBy(*keys).orderBy("ts_index").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *[c for c in series.columns],
        is_change.alias("is_change"),
        F.coalesce(F.sum(is_change.cast("int")).over(before), F.lit(0)).cast("int").alias("segment_id"),
    )


def segment_summary(annotated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per series and segment: ``first_day, last_day, n_days, mean_level``."""
    keys = [quoted(b) for b in by]
    return annotated.groupBy(*keys, "segment_id").agg(
        F.min("ts_index").alias("first_day"),
        F.max("ts_index").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg("value").alias("mean_level"),
    )

