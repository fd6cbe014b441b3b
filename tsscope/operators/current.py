"""Current readings: one row per reading after redeliveries and corrections.

A reading (``obs_id``) may be delivered more than once: as an exact copy
when a file is loaded twice, or as a correction with other values, a later
``received_at`` and another ``file_name``.  The current row of a reading is
the one with the greatest ``received_at``, then the greatest ``file_name``.

The choice is an aggregate (``max_by``) rather than a window, so Spark
combines map-side and never sorts the table; the result does not depend on
row order, and merging new deliveries into an earlier result equals
building from everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsscope.sources.tables import quoted

READING_KEY = "obs_id"
VERSION_ORDER = ("received_at", "file_name")


def current_readings(
    deliveries: DataFrame, key: str = READING_KEY, order: tuple[str, ...] = VERSION_ORDER
) -> DataFrame:
    """Latest version of every reading, all columns unchanged."""
    cols = deliveries.columns
    latest = deliveries.groupBy(quoted(key)).agg(
        F.max_by(F.struct(*[F.col(quoted(c)) for c in cols]), F.struct(*[F.col(quoted(c)) for c in order])).alias("_r")
    )
    return latest.select(*[F.col("_r").getField(c).alias(c) for c in cols])


def merge_deliveries(current: DataFrame, arriving: DataFrame, key: str = READING_KEY) -> DataFrame:
    """Upsert ``arriving`` deliveries into an earlier ``current`` table."""
    return current_readings(current.unionByName(arriving.select(*current.columns)), key)
