"""Bring delivered CSV exports into the series of the feeds that they belong to.

An export file names its feed in its path.  Its readings join the loaded ones as
further values of the same days; loaded readings are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsscope.functions.aggregates import stable_means
from tsscope.functions.buckets import to_day
from tsscope.functions.predicates import finite, not_nan
from tsscope.operators.anomalies import rolling_residual_outliers
from tsscope.operators.current import current_readings
from tsscope.plans.variable_jobs import SERIES_KEYS
from tsscope.plans.workspace import job_dir, table_dir, write_table
from tsscope.sources.catalog import active_variables, to_long
from tsscope.sources.csv_exports import RAW_LINES_SCHEMA, classify_lines, quarantine, readings
from tsscope.sources.stored_table import StoredTable
from tsscope.sources.tables import read_table

DAY_KEYS = [*SERIES_KEYS, "ts_index"]


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds the ``source_id`` of the feed whose code is the third part of ``file_name``; null without such a feed."""
    codes = sources.groupBy(F.col("source_code").alias("_code")).agg(F.min("source_id").alias("source_id"))
    code = F.get(F.split("file_name", "/"), F.lit(2))
    return rows.withColumn("_code", code).join(codes, "_code", "left").drop("_code")


def _all_values(spark: SparkSession, base: str, exported: DataFrame) -> DataFrame:
    """``(source_id, label, ts_index, value, exported)`` of current readings and those of export files together."""
    obs = read_table(spark, base, "observations")
    variables = active_variables(read_table(spark, base, "variable_catalog"), obs)
    columns = ["source_id", "ts", *[F.col(v.column_name).cast("double").alias(v.column_name) for v in variables]]
    both = current_readings(obs).select(*columns, F.lit(False).alias("exported")).unionByName(
        exported.select(*columns, F.lit(True).alias("exported")))
    return to_long(both, variables, ids=("source_id", "ts", "exported")).withColumn("ts_index", to_day(F.col("ts"))).drop("ts")


def backfilled_means(spark: SparkSession, base: str) -> DataFrame:
    """Daily means of every feed and variable over loaded and exported readings; series and quarantine tables written.

    The quarantine holds invalid lines with the first reason they fail, and valid
    ones of files without a known feed (``unknown_source``).  Both tables are made
    anew from all files, so a rerun over the same files gives the same tables.
    """
    sources = read_table(spark, base, "sources")
    classified = classify_lines(read_table(spark, base, "raw_lines", RAW_LINES_SCHEMA)).persist()
    try:
        stray = with_source(classified.where("reason IS NULL"), sources).where("source_id IS NULL")
        rejected = quarantine(classified).unionByName(quarantine(stray.withColumn("reason", F.lit("unknown_source"))))
        StoredTable(spark, table_dir(spark, "backfill_quarantine", base)).replace(rejected)
        exported = with_source(readings(classified), sources).where("source_id IS NOT NULL")
        parts = {"exported": F.col("exported"), "all": F.lit(True)}
        # dealt by day first: the task that resolves readings then keeps no table of sums, which would hold nearly every value's day
        values = _all_values(spark, base, exported).repartition(*DAY_KEYS)
        means = stable_means(values, DAY_KEYS, parts=parts).where(not_nan(F.col("value_all")))
        series = means.select(*DAY_KEYS, (F.col("n_all") - F.col("n_exported")).alias("n_loaded"), "n_exported", F.col("value_all").alias("value"))
        return StoredTable(spark, table_dir(spark, "backfilled_series", base)).replace(series)
    finally:
        classified.unpersist()


def changed_flags(values: DataFrame, means_path: str) -> DataFrame:
    """Days whose anomaly flag depends on whether exported values count.

    ``values`` holds finite values by feed, label and day, and whether they are ``exported``.
    Each series is flagged without and with them, by its centred 7-day mean.  The daily
    means are written to ``means_path``, a new folder: the steps after them read them
    several times, and the values are then resolved and parsed once.
    """
    parts = {"before": ~F.col("exported"), "after": F.lit(True)}
    # dealt by day first: tasks hold few of a day's values, so adding them up before the shuffle fills memory and saves little
    means = write_table(stable_means(values.repartition(*DAY_KEYS), DAY_KEYS, parts=parts), means_path)
    touched = means.where("n_after > n_before").select(*SERIES_KEYS).distinct()
    states = means.join(touched, SERIES_KEYS, "left_semi").unpivot(DAY_KEYS, ["value_before", "value_after"], "state", "value").where("value IS NOT NULL")
    flagged = rolling_residual_outliers(states, [*SERIES_KEYS, "state"], window=7, k=3.0)

    def of(state: str, column: str):
        return F.max(F.when(F.col("state") == state, F.col(column)))

    flags = flagged.groupBy(*DAY_KEYS).agg(
        F.coalesce(of("value_before", "is_anomaly"), F.lit(False)).alias("_before"),
        F.coalesce(of("value_after", "is_anomaly"), F.lit(False)).alias("_after"),
        of("value_before", "value").alias("value_before"), of("value_after", "value").alias("value_after"))
    change = F.when(F.col("_after"), "appears").otherwise("vanishes").alias("change")
    return flags.where("_before != _after").select(*DAY_KEYS, change, "value_before", "value_after")


def backfill_preview(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly flags that would appear or vanish if delivered exports were loaded; preview table written."""
    lines = classify_lines(read_table(spark, base, "raw_lines", RAW_LINES_SCHEMA))
    exported = with_source(readings(lines), read_table(spark, base, "sources")).where("source_id IS NOT NULL")
    preview = changed_flags(_all_values(spark, base, exported).where(finite(F.col("value"))),
                            job_dir(spark, "backfill_daily_means"))
    return StoredTable(spark, table_dir(spark, "backfill_preview", base)).replace(preview)
