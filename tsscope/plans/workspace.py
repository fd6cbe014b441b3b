"""Where jobs keep what they write: the cluster's shared checkpoint folder.

The folder is read from the session (``spark.checkpoint.dir``), never a
machine-local temporary folder, so tables and streaming checkpoints survive
the loss of any executor.  One-off outputs (reports) go to a fresh folder
per run; lasting tables (current readings, the series store, scan tables,
models) live at a fixed folder per source of tables and change only through
new runs beside the earlier ones.  Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_LAYOUT = 3  # a folder for each write of a table


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the whole cluster"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tsscope/{job}/run-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, table: str, source: str) -> str:
    """The lasting folder of a table built from the tables under ``source``.

    Reruns over the same source reach the same table, so upserts stay
    idempotent across runs.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tsscope/tables-{TABLE_LAYOUT}/{table}/{digest}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
