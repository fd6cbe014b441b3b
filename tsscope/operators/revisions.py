"""How far readings that came late or were corrected changed what a day first showed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsscope.functions.aggregates import stable_means
from tsscope.functions.buckets import to_day
from tsscope.functions.predicates import finite
from tsscope.operators.current import READING_KEY, VERSION_ORDER
from tsscope.sources.catalog import Variable, to_long
from tsscope.sources.tables import quoted

SERIES = ["source_id", "label"]


def revised_means(deliveries: DataFrame, variables: list[Variable], days_until_shown: int = 2) -> DataFrame:
    """Daily means as first shown and as they stand now, for every feed and variable.

    A day is first shown ``days_until_shown`` days after it begins, from what has
    arrived before then.  Every delivery of a reading is in force until the next
    one of the same reading arrives, so one pass over each reading's deliveries
    tells which of them a day showed first and which count now.  Returns
    ``(source_id, label, ts_index, n_first, first_value, n_final, final_value)``, a row
    for each day with a finite value in either state.
    """
    in_order = Window.partitionBy(READING_KEY).orderBy(*VERSION_ORDER)
    replaced_at = F.lead("received_at").over(in_order)
    kept = deliveries.select("source_id", "ts", "received_at", replaced_at.alias("_replaced_at"), *[quoted(v.column_name) for v in variables])
    shown_at = F.date_add(to_day(F.col("ts")), days_until_shown).cast("timestamp_ntz")

    def by_then(t: Column) -> Column:
        return F.coalesce(t < shown_at, F.lit(False))

    first = by_then(F.col("received_at")) & ~by_then(F.col("_replaced_at"))
    final = F.col("_replaced_at").isNull()
    states = kept.withColumns({"_first": first, "_final": final}).where("_first or _final")
    long = to_long(states, variables, ids=("source_id", "ts", "_first", "_final")).where(finite(F.col("value")))
    long = long.withColumn("ts_index", to_day(F.col("ts")))
    means = stable_means(long, [*SERIES, "ts_index"], parts={"first": F.col("_first"), "final": F.col("_final")})
    return means.select(
        *SERIES, "ts_index", "n_first", F.col("value_first").alias("first_value"), "n_final", F.col("value_final").alias("final_value"))
