"""Nightly scans over every feed and every variable of current readings.

Both scans resolve redeliveries first, build the daily mean of finite
values for every ``(source_id, label)`` series in one pass over a long
table, and write their output tables anew (reruns give the same tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsscope.operators.anomalies import stl_iqr_anomalies
from tsscope.operators.changepoints import annotate, change_points
from tsscope.plans.variable_jobs import SERIES_KEYS, current_means
from tsscope.plans.workspace import job_dir, table_dir
from tsscope.sources.stored_table import StoredTable


def anomaly_scan(spark: SparkSession, base: str) -> DataFrame:
    """STL (period 7) plus interquartile flags (k = 3) for every feed and variable; table written."""
    parts_path = job_dir(spark, "anomaly-scan-parts")
    flagged = stl_iqr_anomalies(current_means(spark, base), SERIES_KEYS, period=7, k=3.0, parts_path=parts_path)
    return StoredTable(spark, table_dir(spark, "anomaly_table", base)).replace(flagged)


def changepoint_scan(spark: SparkSession, base: str) -> DataFrame:
    """Successive change points of every feed and variable; change and segment tables written."""
    daily = current_means(spark, base).persist()
    try:
        found = change_points(daily, SERIES_KEYS, threshold=3.2, startup=20)
        changes = StoredTable(spark, table_dir(spark, "change_table", base)).replace(found)
        StoredTable(spark, table_dir(spark, "segment_table", base)).replace(annotate(daily, changes, SERIES_KEYS))
        return changes
    finally:
        daily.unpersist()
