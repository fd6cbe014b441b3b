"""Statistics jobs: quantile profiles, interquartile outliers, distribution
distances, change points and seasonal decomposition per feed.

Quantiles are exact (type 7, linear interpolation at zero-based rank
(n-1)p) unless the job says "approximate"; approximate jobs use
bounded-memory summaries with a rank error of at most 0.001, well inside a
stated 0.01.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsscope.functions.aggregates import stable_means
from tsscope.functions.buckets import month_key, to_day
from tsscope.functions.predicates import finite, not_nan
from tsscope.functions.quantiles import (
    approx_quantiles,
    exact_quantiles,
    exact_quantiles_wide,
    quantile_label,
)
from tsscope.operators.anomalies import (
    decompose,
    flag_outliers,
    iqr_fences,
    outside,
    rolling_residual_outliers,
    stl_iqr_anomalies,
)
from tsscope.operators.changepoints import annotate, best_split, change_points, segment_summary
from tsscope.operators.compare import wasserstein
from tsscope.operators.incidents import incident_days
from tsscope.operators.series import bounded, series_base
from tsscope.sources.catalog import active_variables, load_variables, to_long
from tsscope.sources.tables import read_table

SOURCE = ["source_id"]
PROBS = (0.5, 0.75, 0.95, 0.98, 0.99)
APPROX_RANK_ERROR = 0.001
FENCE_K = 3.0
FENCE_CANDIDATES = (1.5, 2.0, 2.5, 3.0, 4.0, 5.0)


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "observations")


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "variable_catalog")


def _finite_sample(obs: DataFrame, column: str) -> DataFrame:
    """Rows with a non-null time and a finite value of ``column``."""
    return obs.where(F.col("ts").isNotNull() & finite(F.col(column)))


def _daily_finite_mean(obs: DataFrame, column: str = "score_var1") -> DataFrame:
    base = series_base(obs, "ts", column, SOURCE, freq="day", keep=finite)
    return stable_means(base, ["source_id", "ts_index"]).drop("n")


# ------------------------------------------------------------ outliers


def reading_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Readings of score_var8 outside their source's fences (k = 3), fences on every row.

    The sample is every row with a non-null time and a finite value; -999 (a
    failed reading) is an ordinary value.
    """
    sample = _finite_sample(_obs(spark, base), "score_var8").select(
        "obs_id", "source_id", "ts", F.col("score_var8").alias("value")
    )
    return flag_outliers(sample, SOURCE, "value", FENCE_K).select(
        "obs_id", "source_id", "ts", "value", "lower", "upper", "is_anomaly"
    )


def top_anomalous_sources(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ten sources with the most score_var2 outliers (k = 3), with their sample sizes.

    Ties on the count are broken by the smaller source id.  Only the rows
    returned are numbered.
    """
    sample = _finite_sample(_obs(spark, base), "score_var2").select("source_id", F.col("score_var2").alias("value"))
    flagged = flag_outliers(sample, SOURCE, "value", FENCE_K)
    per_source = flagged.groupBy("source_id").agg(
        F.count_if(F.col("is_anomaly")).alias("n_anomalies"), F.count(F.lit(1)).alias("n_values")
    )
    order = [F.col("n_anomalies").desc(), F.col("source_id").asc()]
    first = per_source.orderBy(*order).limit(top)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*").orderBy("rank")


def quantile_band_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Days whose 99th percentile of score_var2 is an interquartile outlier (k = 3) in its source."""
    sample = series_base(_obs(spark, base), "ts", "score_var2", SOURCE, freq="day", keep=finite)
    daily = exact_quantiles(sample, ["source_id", "ts_index"], "value", (0.99,)).select(
        "source_id", "ts_index", "value"
    )
    return flag_outliers(daily, SOURCE, "value", FENCE_K).select(
        "source_id", "ts_index", "value", "lower", "upper", "is_anomaly"
    )


def rolling_residual_flags(spark: SparkSession, base: str) -> DataFrame:
    """Days of the daily score_var1 mean that stand out from their centred 7-day rolling mean."""
    daily = _daily_finite_mean(_obs(spark, base))
    flagged = rolling_residual_outliers(daily, SOURCE, window=7, k=FENCE_K)
    return flagged.select("source_id", "ts_index", "value", "residual", "is_anomaly")


# ------------------------------------------------------------ profiles


def _long_finite(spark: SparkSession, base: str) -> DataFrame:
    obs = _obs(spark, base)
    long = to_long(obs, active_variables(_catalog(spark, base), obs), ids=("source_id", "ts"))
    return long.where(finite(F.col("value")))


def source_variable_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per source and variable: n, mean, min, max and exact p50 and p95 of finite values."""
    long = _long_finite(spark, base)
    keys = ["source_id", "label"]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles_wide(long, keys, "value", (0.5, 0.95), ("p50", "p95")).drop("n")
    return stats.join(q, keys).select(*keys, "n", "mean", "min", "max", "p50", "p95")


def approx_source_profile(spark: SparkSession, base: str) -> DataFrame:
    """As the summary, with bounded-memory p50 and p95 in the same single aggregation."""
    long = _long_finite(spark, base)
    q = approx_quantiles(F.col("value"), (0.5, 0.95), APPROX_RANK_ERROR)
    return long.groupBy("source_id", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"), q.alias("_q"),
    ).select("source_id", "label", "n", "mean", "min", "max", F.col("_q")[0].alias("p50"),
             F.col("_q")[1].alias("p95"))


def approx_monthly_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Monthly score_var2 quantiles per source from bounded-memory summaries, long form."""
    b = series_base(_obs(spark, base), "ts", "score_var2", SOURCE, freq="month")
    agg = b.groupBy("source_id", "ts_index").agg(approx_quantiles(F.col("value"), PROBS, APPROX_RANK_ERROR).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(quantile_label(p)) for p in PROBS]).alias("qp"), F.col("_q").alias("value"))
    return agg.select("source_id", "ts_index", F.explode(pairs).alias("_p")).select(
        "source_id", "ts_index", "_p.qp", "_p.value"
    )


def approx_iqr_fences(spark: SparkSession, base: str) -> DataFrame:
    """Per source: approximate quartiles of finite score_var2, fences (k = 3) and exact outlier count."""
    sample = _finite_sample(_obs(spark, base), "score_var2").select("source_id", F.col("score_var2").alias("value"))
    fences = iqr_fences(sample, SOURCE, "value", FENCE_K, approx_error=APPROX_RANK_ERROR)
    # grouped by the joined fences, so the count always belongs to the fences returned beside it
    return sample.join(fences, SOURCE).groupBy("source_id", "n", "q1", "q3", "lower", "upper").agg(
        F.count_if(outside(F.col("value"), F.col("lower"), F.col("upper"))).alias("n_anomalies")
    )


# ------------------------------------------------------------ distances


def yearly_distance(spark: SparkSession, base: str) -> DataFrame:
    """1-Wasserstein distance between each source's finite score_var1 values of 2023 and of 2024."""
    obs = _finite_sample(_obs(spark, base), "score_var1")
    second = F.lit("2024-01-01").cast(obs.schema["ts"].dataType)
    sides = bounded(obs, "ts", "2023-01-01", "2025-01-01").select(
        "source_id", F.when(F.col("ts") < second, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.col("score_var1").alias("value"),
    )
    return wasserstein(sides, SOURCE)


def month_over_month_distance(spark: SparkSession, base: str) -> DataFrame:
    """Per source and month: distance between the previous month's finite score_var1 values and its own.

    Each reading enters twice - as the right sample of its own month and the
    left sample of the next - so every pair is one key of one aggregation.
    """
    obs = _finite_sample(_obs(spark, base), "score_var1")
    month = F.trunc(to_day(F.col("ts")), "month")
    rows = obs.select("source_id", month.alias("_m"), F.col("score_var1").alias("value"))
    both = rows.select("source_id", month_key(F.col("_m")).alias("ts_index"), F.lit("right").alias("side"), "value")
    both = both.unionByName(
        rows.select("source_id", month_key(F.add_months(F.col("_m"), 1)).alias("ts_index"),
                    F.lit("left").alias("side"), "value")
    )
    d = wasserstein(both, ["source_id", "ts_index"])
    return d.where((F.col("n_left") > 0) & (F.col("n_right") > 0))


def _in_period(ts, start, end):
    return (start.isNull() | (ts >= start)) & (end.isNull() | (ts < end))


def compare_periods(spark: SparkSession, base: str) -> DataFrame:
    """Distance between a variable's finite values in two periods of one source, per request.

    Requests meet the long readings by source, label and the four weeks in which they
    fall, once for each side; a reading in both periods enters both samples.
    Requests with an unknown label or an empty sample get zero counts and a null
    distance.
    """
    req = read_table(spark, base, "comparisons")
    obs = _obs(spark, base)
    # a request names its variable by catalogue label; any catalogued column that exists can be compared
    variables = load_variables(_catalog(spark, base), obs)
    long = to_long(obs, variables, ids=("source_id", "ts")).where(finite(F.col("value")))

    def weeks(t: Column) -> Column:
        return F.floor(F.unix_date(to_day(t)) / 28)

    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_start").alias("start"), F.col(f"{side}_end").alias("end")) for side in ("left", "right")])
    first, last = (obs.agg(of("ts")).scalar() for of in (F.min, F.max))
    periods = req.select("request_id", "source_id", "label", F.inline(sides)).withColumn(
        "_from", weeks(F.greatest("start", first))).withColumn("_to", weeks(F.least("end", last))).where("_from <= _to")
    periods = periods.select("request_id", "source_id", "label", "side", "start", "end", F.explode(F.sequence("_from", "_to")).alias("_weeks"))
    met = long.withColumn("_weeks", weeks(F.col("ts"))).join(periods, ["source_id", "label", "_weeks"])
    samples = met.where(_in_period(F.col("ts"), F.col("start"), F.col("end"))).select("request_id", "side", "value")
    d = wasserstein(samples, ["request_id"])
    out = req.select("request_id").join(d, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("n_left"), F.lit(0)).cast("bigint").alias("n_left"),
        F.coalesce(F.col("n_right"), F.lit(0)).cast("bigint").alias("n_right"),
        "distance",
    )


# ------------------------------------------------------------ change points


def monthly_best_split(spark: SparkSession, base: str) -> DataFrame:
    """Best single change point of each source's monthly score_var1 mean (threshold 3.2)."""
    monthly = stable_means(series_base(_obs(spark, base), "ts", "score_var1", SOURCE, freq="month"), ["source_id", "ts_index"])
    return best_split(monthly.where(not_nan(F.col("value"))), SOURCE, threshold=3.2)


def daily_change_points(spark: SparkSession, base: str) -> DataFrame:
    """Successive change points of each source's daily finite score_var1 mean."""
    return change_points(_daily_finite_mean(_obs(spark, base)), SOURCE, threshold=3.2, startup=20)


def annotated_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily score_var1 mean with change marks and segment numbers."""
    daily = _daily_finite_mean(_obs(spark, base))
    changes = change_points(daily, SOURCE, threshold=3.2, startup=20)
    return annotate(daily, changes, SOURCE).select("source_id", "ts_index", "value", "is_change", "segment_id")


def segments(spark: SparkSession, base: str) -> DataFrame:
    """Span, length and mean level of each segment between detected change points."""
    return segment_summary(annotated_daily_series(spark, base), SOURCE)


# ------------------------------------------------------------ STL


def daily_decomposition(spark: SparkSession, base: str) -> DataFrame:
    """STL (period 7) of each source's daily mean of finite score_var1 values."""
    return decompose(_daily_finite_mean(_obs(spark, base)), SOURCE, period=7)


def daily_stl_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Days whose STL remainder is outside its source's fences (k = 3), with the expected band."""
    return stl_iqr_anomalies(_daily_finite_mean(_obs(spark, base)), SOURCE, period=7, k=FENCE_K)


# ------------------------------------------------------------ evaluation


def _counted_incidents(spark: SparkSession, base: str, label: str = "VAR1") -> DataFrame:
    inc = read_table(spark, base, "incidents")
    return inc.where(
        (F.upper(F.trim(F.col("label"))) == F.lit(label)) & (F.col("kind") != F.lit("false_alarm"))
    ).select("incident_id", "source_id", "starts_at", "ends_at")


def detector_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the rolling-residual detector against counted VAR1 incidents."""
    flags = rolling_residual_flags(spark, base).select("source_id", "ts_index", "is_anomaly")
    incidents = _counted_incidents(spark, base)
    covered = incident_days(incidents, flags)
    hit_days = covered.select("source_id", "ts_index").distinct().withColumn("_covered", F.lit(True))
    per_day = flags.join(hit_days, ["source_id", "ts_index"], "left")
    day_stats = per_day.groupBy("source_id").agg(
        F.count_if(F.col("is_anomaly")).alias("n_flagged"),
        F.count_if(F.col("is_anomaly") & F.col("_covered").isNotNull()).alias("n_hit"),
    )
    detected = covered.join(flags.where(F.col("is_anomaly")), ["source_id", "ts_index"]).select(
        "source_id", "incident_id"
    ).distinct().groupBy("source_id").agg(F.count(F.lit(1)).alias("n_detected"))
    n_inc = incidents.groupBy("source_id").agg(F.count(F.lit(1)).alias("n_incidents"))
    out = day_stats.join(n_inc, "source_id", "left").join(detected, "source_id", "left")
    n_incidents = F.coalesce(F.col("n_incidents"), F.lit(0)).cast("bigint")
    n_detected = F.coalesce(F.col("n_detected"), F.lit(0)).cast("bigint")
    return out.select(
        "source_id", "n_flagged", "n_hit", n_incidents.alias("n_incidents"), n_detected.alias("n_detected"),
        F.when(F.col("n_flagged") > 0, F.col("n_hit") / F.col("n_flagged")).alias("precision"),
        F.when(n_incidents > 0, n_detected / n_incidents).alias("recall"),
    )


def fence_multiplier_tuning(spark: SparkSession, base: str) -> DataFrame:
    """F1 of the rolling-residual detector against incidents for each fence multiplier; best one chosen.

    Residuals and quartiles are computed once; the candidate multipliers
    only change the fences, so all candidates are scored in one aggregation.
    """
    daily = _daily_finite_mean(_obs(spark, base))
    from tsscope.operators.series import rolling

    rolled = rolling(daily, 7, SOURCE, out_col="_r").withColumn("residual", F.col("value") - F.col("_r"))
    quart = exact_quantiles_wide(rolled.where(F.col("residual").isNotNull()), SOURCE, "residual", (0.25, 0.75),
                                 ("q1", "q3")).drop("n")
    covered = incident_days(_counted_incidents(spark, base), daily).select("source_id", "ts_index").distinct()
    labelled = rolled.join(quart, SOURCE, "left").join(
        covered.withColumn("_pos", F.lit(True)), ["source_id", "ts_index"], "left"
    )
    ks = F.explode(F.array(*[F.lit(float(k)) for k in FENCE_CANDIDATES])).alias("k")
    per_k = labelled.select("*", ks)
    iqr = F.col("q3") - F.col("q1")
    flagged = F.coalesce(
        outside(F.col("residual"), F.col("q1") - F.col("k") * iqr, F.col("q3") + F.col("k") * iqr), F.lit(False)
    )
    pos = F.col("_pos").isNotNull()
    scores = per_k.groupBy("k").agg(
        F.count_if(flagged & pos).alias("tp"), F.count_if(flagged & ~pos).alias("fp"),
        F.count_if(~flagged & pos).alias("fn"),
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = scores.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom))
    best = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("k").asc())
    return scored.withColumn("chosen", F.row_number().over(best) == 1).select("k", "tp", "fp", "fn", "f1", "chosen")
