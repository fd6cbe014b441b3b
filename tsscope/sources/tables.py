"""Table access by name under a base folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet``, with a declared schema if given; columns are pruned by the plan."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(base, name))


def quoted(name: str) -> str:
    """Back-quote a column name so dots are part of the name, not a field path."""
    return "`" + name.replace("`", "``") + "`"


def has_column(df: DataFrame, name: str) -> bool:
    """Exact, case-sensitive test for a top-level column name."""
    return name in df.schema.fieldNames()
