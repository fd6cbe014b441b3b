"""Observation tables delivered as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_observations(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV observation files; ``NA`` and empty fields are missing.

    With a schema (the normal case) nothing is inferred, so the read is a
    single pass; without one, column types are inferred from the data.
    ``NaN``, ``Inf`` and ``-Inf`` read as the special doubles, and times as
    wall-clock ``timestamp_ntz`` keeping microseconds.
    """
    reader = (
        spark.read.option("header", "true")
        .option("nullValue", "NA")
        .option("nanValue", "NaN")
        .option("positiveInf", "Inf")
        .option("negativeInf", "-Inf")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true").option("preferDate", "false")
    return reader.csv(path)


def write_observations(df: DataFrame, path: str) -> None:
    """Write observations as CSV files that :func:`read_observations` reads back unchanged."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("nullValue", "NA")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
