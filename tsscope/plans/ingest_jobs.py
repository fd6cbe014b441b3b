"""Ingest jobs: delivered CSV export lines to typed readings and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsscope.functions.predicates import not_nan
from tsscope.operators.series import series_base
from tsscope.plans.workspace import table_dir
from tsscope.sources.csv_exports import (
    EXPORT_PREFIX,
    RAW_LINES_SCHEMA,
    TIME_FIELD,
    classify_lines,
    parse_number,
    quarantine,
    readings,
    text_day,
)
from tsscope.sources.stored_table import StoredTable
from tsscope.sources.tables import read_table


def raw_line_days(spark: SparkSession, base: str) -> DataFrame:
    """Day named by the TS text of every data line (null for anything not a real date)."""
    return text_day(read_table(spark, base, "raw_lines", RAW_LINES_SCHEMA))


def rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected data line with the first reason it fails validation."""
    return quarantine(classify_lines(read_table(spark, base, "raw_lines", RAW_LINES_SCHEMA)))


def daily_means_of_lines(raw_lines: DataFrame) -> DataFrame:
    """Count and mean of score_var1 per export file and day, straight from the lines.

    The time column stays text: the series builder reads its date and drops
    text without one.  Only the fields used are checked, so a line with a
    malformed time of day or another bad variable still counts.
    """
    names, fields = F.col("_names"), F.col("_fields")
    position = F.array_position(names, f"{EXPORT_PREFIX}1").cast("int")
    values = classify_lines(raw_lines).where((F.trim(names[0]) == TIME_FIELD) & (F.size(fields) == F.size(names))).select(
        "file_name", F.col("_t").alias("ts"), F.get(fields, position - 1).alias("field")
    )
    values = values.select("file_name", "ts", parse_number(F.col("field")).alias("value"))
    daily = series_base(values, "ts", "value", ["file_name"], freq="day").groupBy("file_name", "ts_index")
    return daily.agg(F.count("*").alias("n"), F.avg("value").alias("value")).where(not_nan(F.col("value")))


def text_time_means(spark: SparkSession, base: str) -> DataFrame:
    """Daily score_var1 means per export file, built from text times."""
    return daily_means_of_lines(read_table(spark, base, "raw_lines", RAW_LINES_SCHEMA))


def load_exports(spark: SparkSession, base: str) -> DataFrame:
    """Parse all delivered lines: write readings and quarantined lines, return the readings.

    The line table is read once and classified once (cached for the two
    writes).  Both tables are made anew from all files, so loading the same
    files again adds no rows.
    """
    classified = classify_lines(read_table(spark, base, "raw_lines", RAW_LINES_SCHEMA)).persist()
    try:
        out = table_dir(spark, "csv_exports", base)
        StoredTable(spark, f"{out}/quarantine").replace(quarantine(classified))
        return StoredTable(spark, f"{out}/readings").replace(readings(classified))
    finally:
        classified.unpersist()
