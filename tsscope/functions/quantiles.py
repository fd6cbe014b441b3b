"""Exact and bounded-memory quantiles per key.

Exact quantiles follow the linear-interpolation definition (type 7 of
Hyndman and Fan): with the key's n values sorted x1..xn and h = (n-1)p + 1,
j = floor(h), g = h - j, the quantile is xj when g = 0 or xj = x(j+1), else
(1-g)xj + g x(j+1).  They are computed from counts of distinct values and
exact running counts (:mod:`tsscope.functions.ordered`), so no task ever
holds all values of one key, unlike ``percentile``.

Approximate quantiles use ``percentile_approx`` (Greenwald-Khanna
summaries, merged map-side), whose rank error is at most 1/accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.functions.ordered import DEFAULT_BLOCKS, running_counts

DEFAULT_PROBS = (0.5, 0.75, 0.95, 0.98, 0.99)


def quantile_label(p: float) -> str:
    """Label of a probability as a percentage, e.g. 0.95 -> '95%'."""
    return f"{100 * p:.7g}%"


def interpolate(x_lo: Column, x_hi: Column, g: Column) -> Column:
    """Linear interpolation that keeps equal neighbours and infinities exact."""
    return F.when((g == F.lit(0.0)) | (x_lo == x_hi), x_lo).otherwise(
        (F.lit(1.0) - g) * x_lo + g * x_hi
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float] = DEFAULT_PROBS,
    blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Exact type-7 quantiles of ``value`` per key, in long form.

    ``df`` must already hold only the values to use (no null or NaN).
    Returns ``(*keys, n, p_index, p, value)``: one row per key and
    probability, where ``p_index`` is the position in ``probs``.  Each
    distinct value carries its rank range; only the (at most two) values
    around each target rank survive, so the final grouping is tiny.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_counts(counted, keys, "_v", ["_c"], blocks=blocks, with_next=False).select(
        *keys, "_v", F.col("total__c").alias("n"),
        (F.col("cum__c") - F.col("_c") + 1).alias("_from"), F.col("cum__c").alias("_to"),
    )
    h = [(F.col("n") - 1).cast("double") * F.lit(float(p)) for p in probs]
    targets = F.array(
        *[
            F.struct(
                F.lit(i).alias("p_index"),
                F.lit(float(p)).alias("p"),
                # zero-based h = (n-1)p; the order statistics around it, as 1-based ranks
                (F.floor(h[i]) + 1).cast("bigint").alias("r_lo"),
                (F.ceil(h[i]) + 1).cast("bigint").alias("r_hi"),
                (h[i] - F.floor(h[i])).alias("g"),
            )
            for i, p in enumerate(probs)
        ]
    )

    def covers(r: Column) -> Column:
        return (r >= F.col("_from")) & (r <= F.col("_to"))

    hits = ranked.select(
        *keys, "n", "_v", "_from", "_to",
        F.explode(F.filter(targets, lambda t: covers(t["r_lo"]) | covers(t["r_hi"]))).alias("t"),
    )
    picked = hits.groupBy(*keys, "n", "t.p_index", "t.p", "t.g").agg(
        F.max(F.when(covers(F.col("t.r_lo")), F.col("_v"))).alias("_x_lo"),
        F.max(F.when(covers(F.col("t.r_hi")), F.col("_v"))).alias("_x_hi"),
    )
    return picked.select(
        *keys, "n", "p_index", "p",
        interpolate(F.col("_x_lo"), F.col("_x_hi"), F.col("g")).alias("value"),
    )


def exact_quantiles_wide(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Exact quantiles per key as columns ``names`` (one row per key, plus ``n``)."""
    long = exact_quantiles(df, keys, value, probs, blocks=blocks)
    return long.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(name) for i, name in enumerate(names)],
    )


def approx_quantiles(value: Column, probs: Sequence[float], rank_error: float = 0.001) -> Column:
    """Bounded-memory quantile aggregate: an array aligned with ``probs``.

    The rank error of each returned value is at most ``rank_error``.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    return F.percentile_approx(value, [float(p) for p in probs], accuracy)
