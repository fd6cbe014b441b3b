"""Series jobs: bucketed, aggregated, ordered and compared series per feed.

Every job reads the tables under ``base`` and returns a DataFrame; the
parameters of each job (variable, frequency, bounds) are stated in its
docstring.  "Usable" values are neither null nor NaN (infinities stay);
repeated deliveries of a reading count as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsscope.functions.buckets import month_key, month_to_day, to_day, week_key, week_to_day
from tsscope.functions.predicates import not_nan, usable
from tsscope.operators.compare import safe_ratio, series_ratio
from tsscope.operators.series import (
    aggregate_series,
    build_series,
    quantile_series,
    rolling,
    series_base,
    thin,
    view_range,
    with_position,
)
from tsscope.plans.workspace import job_dir, write_table
from tsscope.sources.catalog import active_variables, resolve_label, to_long, variable_presence
from tsscope.sources.tables import read_table

SOURCE = ["source_id"]
REFERENCE_SOURCE_ID = 1


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "observations")


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "variable_catalog")


def weekly_mean_series(spark: SparkSession, base: str) -> DataFrame:
    """Main entry point: weekly mean of VAR9 per source for 2023-03-01 <= ts < 2024-12-01.

    The label is resolved through the catalogue; bounds apply to the raw
    time before bucketing and reach the Parquet scan.  Weeks are keyed
    ``yyyy-WW`` (calendar year, ISO week).  The series table is written and
    returned in ``(source_id, ts_index)`` order.
    """
    obs = _obs(spark, base)
    var = resolve_label(_catalog(spark, base), "VAR9")
    series = build_series(
        obs, "ts", var.column_name, SOURCE, freq="week", agg="mean",
        start="2023-03-01 00:00:00", end="2024-12-01 00:00:00", sort=False,
    )
    return write_table(series, job_dir(spark, "weekly_mean_series")).orderBy("source_id", "ts_index")


def daily_base_series(spark: SparkSession, base: str) -> DataFrame:
    """Unaggregated daily series of VAR1 per source for 2024-01-01 <= ts < 2024-07-01."""
    obs = _obs(spark, base)
    var = resolve_label(_catalog(spark, base), "VAR1")
    return series_base(obs, "ts", var.column_name, SOURCE, freq="day",
                       start="2024-01-01 00:00:00", end="2024-07-01 00:00:00").orderBy("source_id", "ts_index")


def point_series(spark: SparkSession, base: str) -> DataFrame:
    """Point series of score_var4: raw times kept; a requested count is ignored."""
    return build_series(_obs(spark, base), "ts", "score_var4", SOURCE, freq="point", agg="count")


def _reading_days(spark: SparkSession, base: str) -> DataFrame:
    obs = _obs(spark, base)
    return obs.where(F.col("ts").isNotNull()).select(to_day(F.col("ts")).alias("day")).distinct()


def week_keys_of_days(spark: SparkSession, base: str) -> DataFrame:
    """Week key (calendar year, ISO week) of every distinct reading day."""
    return _reading_days(spark, base).select("day", week_key(F.col("day")).alias("week_key"))


def month_keys_of_days(spark: SparkSession, base: str) -> DataFrame:
    """Month key of every distinct reading day."""
    return _reading_days(spark, base).select("day", month_key(F.col("day")).alias("month_key"))


def week_key_dates(spark: SparkSession, base: str) -> DataFrame:
    """Plotting date of every distinct week key: 1 January plus 7 x week days."""
    keys = _reading_days(spark, base).select(week_key(F.col("day")).alias("week_key")).distinct()
    return keys.select("week_key", week_to_day(F.col("week_key")).alias("day"))


def month_key_dates(spark: SparkSession, base: str) -> DataFrame:
    """First day of every distinct month key."""
    keys = _reading_days(spark, base).select(month_key(F.col("day")).alias("month_key")).distinct()
    return keys.select("month_key", month_to_day(F.col("month_key")).alias("day"))


def monthly_count(spark: SparkSession, base: str) -> DataFrame:
    """Monthly count of usable score_var5 readings per source."""
    return build_series(_obs(spark, base), "ts", "score_var5", SOURCE, freq="month", agg="count", sort=False)


def daily_count_above(spark: SparkSession, base: str) -> DataFrame:
    """Daily count of score_var1 readings >= 900 per source, zeros kept."""
    return build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="day", agg="count_above",
                        threshold=900.0, sort=False)


def weekly_count_equal(spark: SparkSession, base: str) -> DataFrame:
    """Weekly count of score_var7 readings equal to 900 per source, zeros kept."""
    return build_series(_obs(spark, base), "ts", "score_var7", SOURCE, freq="week", agg="count_equal",
                        target=900.0, sort=False)


def exact_time_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean of score_var3 per source and exact raw timestamp."""
    return build_series(_obs(spark, base), "ts", "score_var3", SOURCE, freq="exact", agg="mean")


def daily_range(spark: SparkSession, base: str) -> DataFrame:
    """Daily max minus min of score_var5 per source (a caller-supplied aggregate)."""
    return build_series(_obs(spark, base), "ts", "score_var5", SOURCE, freq="day",
                        agg=lambda v: F.max(v) - F.min(v))


def daily_stddev(spark: SparkSession, base: str) -> DataFrame:
    """Daily sample standard deviation of score_var4; undefined buckets are dropped."""
    return build_series(_obs(spark, base), "ts", "score_var4", SOURCE, freq="day", agg=F.stddev_samp, sort=False)


def all_sources_daily_mean(spark: SparkSession, base: str) -> DataFrame:
    """One daily mean series of score_var1 over all sources, with the value count."""
    b = series_base(_obs(spark, base), "ts", "score_var1", (), freq="day")
    out = b.groupBy("ts_index").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"))
    return out.where(not_nan(F.col("value"))).orderBy("ts_index")


def iso_week_mean(spark: SparkSession, base: str) -> DataFrame:
    """Weekly mean of score_var1 keyed by the Monday of the ISO week."""
    return build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="iso_week", agg="mean")


def daily_mean_with_position(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean of score_var1 with each day's 1-based position in its source."""
    s = build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="day", agg="mean", sort=False)
    return with_position(s, SOURCE).orderBy("source_id", "position")


def thinned_weekly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly counts of usable score_var1 per source, thinned to about 30 rows."""
    s = build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="week", agg="count", sort=False)
    return thin(s, SOURCE, target=30)


def rolling_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts of usable score_var3 with their centred 7-row rolling mean."""
    s = build_series(_obs(spark, base), "ts", "score_var3", SOURCE, freq="day", agg="count", sort=False)
    return rolling(s, 7, SOURCE, align="center", out_col="rolling_mean")


def weekly_view(spark: SparkSession, base: str) -> DataFrame:
    """Weekly mean of VAR1 over all rows, then cut to keys '2024-10' <= k < '2024-20'."""
    var = resolve_label(_catalog(spark, base), "VAR1")
    s = build_series(_obs(spark, base), "ts", var.column_name, SOURCE, freq="week", agg="mean", sort=False)
    return view_range(s, "2024-10", "2024-20").orderBy("source_id", "ts_index")


def monthly_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact monthly quantiles (50, 75, 95, 98, 99%) of VAR2 per source, long form."""
    var = resolve_label(_catalog(spark, base), "VAR2")
    return quantile_series(_obs(spark, base), "ts", var.column_name, SOURCE, freq="month",
                           probs=(0.5, 0.75, 0.95, 0.98, 0.99))


def observations_long(spark: SparkSession, base: str) -> DataFrame:
    """Every enabled, existing catalogued variable as ``(obs_id, source_id, ts, label, value)``."""
    obs = _obs(spark, base)
    return to_long(obs, active_variables(_catalog(spark, base), obs))


def monthly_mean_all_variables(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean of every catalogued variable per source, from one long table in one pass."""
    long = observations_long(spark, base)
    base_rows = long.select("source_id", "label", month_key(to_day(F.col("ts"))).alias("ts_index"), "value")
    return aggregate_series(base_rows, ["source_id", "label"], "mean")


def variable_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each catalogue label with its column, whether it exists and its usable count."""
    return variable_presence(_catalog(spark, base), _obs(spark, base))


def daily_exceedance_rate(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of usable score_var1 readings >= 900: count above over count."""
    obs = _obs(spark, base)
    b = series_base(obs, "ts", "score_var1", SOURCE, freq="day")
    above = aggregate_series(b, SOURCE, "count_above", threshold=900.0)
    total = aggregate_series(b, SOURCE, "count")
    return series_ratio(above, total, SOURCE)


def _daily_volumes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "daily_volumes").select(
        "source_id", F.col("day").alias("ts_index"), F.col("volume").alias("value")
    )


def ratio_to_volume(spark: SparkSession, base: str) -> DataFrame:
    """Daily count of usable score_var1 readings over the expected volume, on the volume's days."""
    counts = build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="day", agg="count", sort=False)
    return series_ratio(counts, _daily_volumes(spark, base), SOURCE)


def ratio_to_reference_source(spark: SparkSession, base: str, reference: int = REFERENCE_SOURCE_ID) -> DataFrame:
    """Each source's daily score_var1 mean over the reference source's, on the reference's days.

    Every source with a series gets one row per day of the reference series
    (a missing numerator counts as 0).  The grid is built per source from
    the reference span (two scalars read at plan time) and kept to the
    reference's days by an equi-join, so no cross product is formed.
    """
    daily = build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="day", agg="mean", sort=False)
    ref = daily.where(F.col("source_id") == F.lit(reference)).select("ts_index", F.col("value").alias("_y"))
    span = ref.agg(F.min("ts_index").alias("lo"), F.max("ts_index").alias("hi")).first()
    if span is None or span["lo"] is None:
        return daily.limit(0).select("source_id", "ts_index", "value")
    sources = daily.select("source_id").distinct()
    grid = sources.select(
        "source_id",
        F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("ts_index"),
    ).join(ref, "ts_index")
    joined = grid.join(daily, ["source_id", "ts_index"], "left")
    x = F.coalesce(F.col("value"), F.lit(0.0))
    return joined.select("source_id", "ts_index", safe_ratio(x, F.col("_y")).alias("value"))


def volume_shortfall_days(spark: SparkSession, base: str) -> DataFrame:
    """Source days that delivered under half of a finite, positive expected volume."""
    obs = _obs(spark, base)
    delivered = obs.where(F.col("ts").isNotNull()).groupBy(
        "source_id", to_day(F.col("ts")).alias("ts_index")
    ).agg(F.count(F.lit(1)).alias("delivered"))
    vol = read_table(spark, base, "daily_volumes").where(
        usable(F.col("volume")) & (F.col("volume") > 0) & (F.abs(F.col("volume")) != F.lit(float("inf")))
    ).select("source_id", F.col("day").alias("ts_index"), "volume")
    joined = vol.join(delivered, ["source_id", "ts_index"], "left")
    d = F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint")
    ratio = d.cast("double") / F.col("volume")
    return joined.select("source_id", "ts_index", d.alias("delivered"), "volume", ratio.alias("ratio")).where(
        F.col("ratio") < 0.5
    )


def daily_mean_from(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean of score_var1 per source from 2024-06-01 (inclusive lower bound only)."""
    return build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="day", agg="mean",
                        start="2024-06-01 00:00:00")


def daily_mean_until(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean of score_var1 per source before 2023-06-01 (exclusive upper bound only)."""
    return build_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="day", agg="mean",
                        end="2023-06-01 00:00:00")


def reading_days(spark: SparkSession, base: str) -> DataFrame:
    """Day bucket of every reading with a time: ``(obs_id, source_id, ts, day)``, repeats kept."""
    obs = _obs(spark, base)
    return obs.where(F.col("ts").isNotNull()).select("obs_id", "source_id", "ts", to_day(F.col("ts")).alias("day"))


def daily_latency_mean(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean of score_var2 per source; infinities carry into the mean, NaN means are dropped."""
    return build_series(_obs(spark, base), "ts", "score_var2", SOURCE, freq="day", agg="mean")


def daily_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact daily quantiles (50, 75, 95, 98, 99%) of the integer score score_var1 per source."""
    return quantile_series(_obs(spark, base), "ts", "score_var1", SOURCE, freq="day")


def weekly_share_at_target(spark: SparkSession, base: str) -> DataFrame:
    """Weekly share of usable score_var7 readings exactly at 900: count-equal series over count series."""
    b = series_base(_obs(spark, base), "ts", "score_var7", SOURCE, freq="week")
    return series_ratio(aggregate_series(b, SOURCE, "count_equal"), aggregate_series(b, SOURCE, "count"), SOURCE)
