"""Jobs over every feed and every catalogued variable at once.

They work on current readings: redeliveries and corrections are resolved first,
then all variables are unpivoted in one pass, so a new variable needs a row in
the catalogue and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsscope.functions.aggregates import stable_means
from tsscope.functions.buckets import bucket, month_key, to_day
from tsscope.functions.predicates import finite
from tsscope.operators import anomalies, changepoints, incidents
from tsscope.operators.compare import change_attribution, correlations
from tsscope.operators.current import current_readings
from tsscope.operators.revisions import revised_means
from tsscope.operators.series import fill_calendar
from tsscope.plans.workspace import job_dir, table_dir, write_table
from tsscope.sources.catalog import active_variables, to_long
from tsscope.sources.stored_table import StoredTable
from tsscope.sources.tables import quoted, read_table

SERIES_KEYS = ["source_id", "label"]
#: Days without a change for which thresholds are simulated; longer stretches use the last one.
LONGEST_WATCHED = 800


def current_values(spark: SparkSession, base: str) -> DataFrame:
    """``(source_id, label, ts, value)``: every finite value of current readings."""
    obs = read_table(spark, base, "observations")
    variables = active_variables(read_table(spark, base, "variable_catalog"), obs)
    return to_long(current_readings(obs), variables, ids=("source_id", "ts")).where(finite(F.col("value")))


def current_means(spark: SparkSession, base: str, freq: str = "day") -> DataFrame:
    """``(source_id, label, ts_index, value)``: mean of finite values per bucket over current readings.

    Readings are dealt out by feed and bucket before they become one row per
    variable, so the means need no further shuffle of these many rows.
    """
    obs = read_table(spark, base, "observations")
    variables = active_variables(read_table(spark, base, "variable_catalog"), obs)
    columns = sorted({v.column_name for v in variables})
    readings = current_readings(obs).where(F.col("ts").isNotNull()).select("source_id", bucket(F.col("ts"), freq).alias("ts_index"), *map(quoted, columns))
    # an array keeps the rows where they are; after an unpivot they would be shuffled again
    each = F.array(*[F.struct(F.lit(v.label).alias("label"), F.col(quoted(v.column_name)).cast("double").alias("value")) for v in variables])
    values = readings.repartition("source_id", "ts_index").select("source_id", "ts_index", F.inline(each)).where(finite(F.col("value")))
    return stable_means(values, [*SERIES_KEYS, "ts_index"]).drop("n")


def monthly_split_significance(spark: SparkSession, base: str) -> DataFrame:
    """Best split of each monthly mean series, and how likely chance alone gives one as good."""
    return changepoints.split_significance(current_means(spark, base, "month"), SERIES_KEYS)


def revision_report(spark: SparkSession, base: str) -> DataFrame:
    """Every daily mean as first shown two days later and as late and corrected readings left it."""
    obs = read_table(spark, base, "observations")
    return revised_means(obs, active_variables(read_table(spark, base, "variable_catalog"), obs))


def reported_incident_evidence(spark: SparkSession, base: str) -> DataFrame:
    """How many readings during each reported incident leave the range of the four weeks before."""
    obs = read_table(spark, base, "observations")
    variables = active_variables(read_table(spark, base, "variable_catalog"), obs)
    return incidents.incident_evidence(read_table(spark, base, "incidents"), current_readings(obs), variables)


def anomaly_event_table(spark: SparkSession, base: str) -> DataFrame:
    """Runs of days that stand out from their centred 7-day mean, with the feeds that share them; table written."""
    # written, because fences and flags each read the whole series
    daily = write_table(current_means(spark, base), job_dir(spark, "anomaly-events-means"))
    flagged = anomalies.rolling_residual_outliers(daily, SERIES_KEYS, window=7, k=3.0)
    events = anomalies.anomaly_events(flagged, "source_id", ["label"]).withColumnRenamed("n_members", "n_sources")
    return StoredTable(spark, table_dir(spark, "anomaly_events", base)).replace(events)


def regular_daily_means(spark: SparkSession, base: str) -> DataFrame:
    """Daily means on an unbroken calendar, gaps filled along straight lines."""
    return fill_calendar(current_means(spark, base), SERIES_KEYS)


def variable_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of the daily means of every two variables of a feed."""
    return correlations(current_means(spark, base), ["source_id"]).withColumnRenamed("n", "n_days")


def mean_change_attribution(spark: SparkSession, base: str) -> DataFrame:
    """What each feed adds to every monthly change of a variable's overall mean, by its values and by its share."""
    months = current_values(spark, base).withColumn("month", F.trunc(to_day(F.col("ts")), "month"))
    effects = change_attribution(stable_means(months, ["label", "month", "source_id"]), "source_id", ["label"])
    return effects.select("label", month_key(F.col("month")).alias("ts_index"), "source_id", "value_effect", "share_effect")


def calibrated_change_watch(spark: SparkSession, base: str) -> DataFrame:
    """Every daily mean watched for level changes; random series would raise one false alarm in 500 days."""
    thresholds = changepoints.false_alarm_thresholds(spark, rate=1 / 500, longest=LONGEST_WATCHED)
    return changepoints.watch(current_means(spark, base), SERIES_KEYS, thresholds)
