"""Delivery validation and current-reading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsscope.operators.current import current_readings, merge_deliveries
from tsscope.operators.quality import arrival_lateness, day_gaps, redelivery_report, value_quality
from tsscope.plans.workspace import job_dir, table_dir, write_table
from tsscope.sources.catalog import active_variables
from tsscope.sources.stored_table import StoredTable
from tsscope.sources.tables import read_table


def observation_quality(spark: SparkSession, base: str) -> DataFrame:
    """Missing, NaN, infinite and usable counts per source and variable; the report is written."""
    obs = read_table(spark, base, "observations")
    variables = active_variables(read_table(spark, base, "variable_catalog"), obs)
    return write_table(value_quality(obs, variables), job_dir(spark, "observation_quality"))


def delivery_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeats, corrected readings and correction delay per source; the report is written."""
    obs = read_table(spark, base, "observations")
    return write_table(redelivery_report(obs), job_dir(spark, "delivery_repeats"))


def missing_days(spark: SparkSession, base: str) -> DataFrame:
    """Days without any reading strictly inside each source's active span."""
    return day_gaps(read_table(spark, base, "observations"))


def arrival_lateness_daily(spark: SparkSession, base: str) -> DataFrame:
    """Late (over a day) and early arrivals per source and reading day, with the largest delay."""
    return arrival_lateness(read_table(spark, base, "observations"))


def merge_into_current(table: StoredTable, arriving: DataFrame) -> DataFrame:
    """Merge deliveries into a current-readings table and return it.

    Merging deliveries that it already holds changes no row.
    """
    before = table.read()
    return table.replace(current_readings(arriving) if before is None else merge_deliveries(before, arriving))


def current_readings_table(spark: SparkSession, base: str) -> DataFrame:
    """Merge all deliveries into the lasting current-readings table and return it.

    One row per ``obs_id``: the delivery with the greatest ``received_at``,
    then the greatest ``file_name``.  Rerunning merges nothing new.
    """
    obs = read_table(spark, base, "observations")
    return merge_into_current(StoredTable(spark, table_dir(spark, "current_readings", base)), obs)
