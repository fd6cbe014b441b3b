"""Delivery validation reports over observation tables.

Each report is one aggregation pass (partial aggregation map-side, one
shuffle on the report key), so it scales with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.functions.buckets import to_day
from tsscope.functions.predicates import is_infinite, usable
from tsscope.sources.catalog import Variable
from tsscope.sources.tables import quoted

SECONDS_PER_DAY = 86_400


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def value_quality(observations: DataFrame, variables: list[Variable], source: str = "source_id") -> DataFrame:
    """Missing, NaN, infinite and usable counts per source and variable.

    One pass: all variables are counted in a single aggregation per source,
    then turned into ``(source, label, ...)`` rows.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("ts").isNull()).alias("n_null_ts")]
    for i, v in enumerate(variables):
        c = F.col(quoted(v.column_name))
        aggs += [
            F.count_if(c.isNull()).alias(f"_null{i}"),
            F.count_if(F.isnan(c)).alias(f"_nan{i}"),
            F.count_if(is_infinite(c)).alias(f"_inf{i}"),
            F.count_if(usable(c)).alias(f"_use{i}"),
        ]
    per_source = observations.groupBy(quoted(source)).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(v.label).alias("label"),
                F.col(f"_null{i}").alias("n_null"),
                F.col(f"_nan{i}").alias("n_nan"),
                F.col(f"_inf{i}").alias("n_inf"),
                F.col(f"_use{i}").alias("n_usable"),
            )
            for i, v in enumerate(variables)
        ]
    )
    return per_source.select(quoted(source), "n_rows", "n_null_ts", F.explode(rows).alias("q")).select(
        quoted(source), "q.label", "n_rows", "n_null_ts", "q.n_null", "q.n_nan", "q.n_inf", "q.n_usable"
    )


def redelivery_report(observations: DataFrame, source: str = "source_id", key: str = "obs_id") -> DataFrame:
    """Exact repeats, corrected readings and correction delay per source.

    Whole rows are compared with nulls equal and NaN equal to NaN (grouping
    semantics).
    """
    cols = [quoted(c) for c in observations.columns]
    distinct_rows = observations.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_reading = distinct_rows.groupBy(quoted(source), quoted(key)).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_copies").alias("_rows"),
        seconds_between(F.min("received_at"), F.max("received_at")).alias("_delay"),
    )
    return per_reading.groupBy(quoted(source)).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_readings"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("_versions") >= 2).alias("n_corrected"),
        F.coalesce(F.max("_delay"), F.lit(0.0)).alias("max_correction_delay_s"),
    )


def day_gaps(observations: DataFrame, source: str = "source_id", time_col: str = "ts") -> DataFrame:
    """Calendar days with no reading strictly inside each source's span.

    ``(source, day)`` pairs are deduplicated map-side first; each source's
    span is expanded into its days (bounded by the calendar) and the present
    days are removed with an anti join.
    """
    days = observations.where(F.col(quoted(time_col)).isNotNull()).select(
        quoted(source), to_day(F.col(quoted(time_col))).alias("day")
    ).distinct()
    spans = days.groupBy(quoted(source)).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    inside = spans.where(F.datediff("_last", "_first") >= 2).select(
        quoted(source),
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("day"),
    )
    return inside.join(days, [source, "day"], "left_anti")


def arrival_lateness(
    observations: DataFrame, source: str = "source_id", late_after_s: float = SECONDS_PER_DAY
) -> DataFrame:
    """Late and early arrivals per source and reading day.

    ``delay = received_at - ts``; late means a delay over ``late_after_s``,
    early means received before the reading time.
    """
    delay = seconds_between(F.col("ts"), F.col("received_at"))
    return observations.where(F.col("ts").isNotNull()).groupBy(
        quoted(source), to_day(F.col("ts")).alias("ts_index")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(float(late_after_s))).alias("n_late"),
        F.count_if(F.col("received_at") < F.col("ts")).alias("n_early"),
        F.max(delay).alias("max_delay_s"),
    )
