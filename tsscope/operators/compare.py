"""Compare series: ratio of two series, 1-Wasserstein distance of samples, correlation of variables,
and what each member adds to a change of an overall mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.functions.ordered import DEFAULT_BLOCKS, running_counts
from tsscope.sources.tables import quoted

POS_INF = float("inf")
NAN = float("nan")


def safe_ratio(x: Column, y: Column) -> Column:
    """x / y with IEEE results where ANSI division would raise.

    y null gives null, y NaN gives NaN, y = 0 (or -0.0) gives +Inf, -Inf or
    NaN by the sign of x.
    """
    x = x.cast("double")
    y = y.cast("double")
    return (
        F.when(y.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(y) | F.isnan(x), F.lit(NAN))
        .when(y == F.lit(0.0),
              F.when(x > 0, F.lit(POS_INF)).when(x < 0, F.lit(-POS_INF)).otherwise(F.lit(NAN)))
        .otherwise(x / y)
    )


def series_ratio(num: DataFrame, den: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Numerator series over denominator series, on the denominator's keys.

    A right outer join on ``(*by, ts_index)`` (missing keys match each other);
    a missing or NaN numerator counts as 0, numerator-only keys are dropped
    and a repeated denominator key gives repeated rows.
    """
    keys = [*by, "ts_index"]
    n = num.select(*[F.col(quoted(k)).alias(f"_n_{i}") for i, k in enumerate(keys)],
                   F.col("value").alias("_x"))
    cond = [F.col(f"_n_{i}").eqNullSafe(F.col(quoted(k))) for i, k in enumerate(keys)]
    joined = n.join(den, cond, "right")
    x = F.coalesce(F.nanvl(F.col("_x").cast("double"), F.lit(0.0)), F.lit(0.0))
    return joined.select(*[F.col(quoted(k)) for k in keys], safe_ratio(x, F.col("value")).alias("value"))


def wasserstein(
    samples: DataFrame,
    keys: Sequence[str],
    side: str = "side",
    value: str = "value",
    left: str = "left",
    right: str = "right",
    blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """1-Wasserstein distance between the left and right samples of each key.

    ``samples`` holds ``(*keys, side, value)`` with finite values.  Over the
    pooled distinct values x1 < x2 < ... the distance is
    sum |F_left(xi) - F_right(xi)| (x(i+1) - xi) with F the empirical CDFs.
    Returns ``(*keys, n_left, n_right, distance)``; the distance is null when
    a side is empty.  Running CDFs come from :func:`running_counts`, so a
    key with most of the data is still split across tasks.
    """
    keys = list(keys)
    counted = samples.groupBy(*keys, F.col(value).alias("_v")).agg(
        F.count_if(F.col(side) == F.lit(left)).alias("_cl"),
        F.count_if(F.col(side) == F.lit(right)).alias("_cr"),
    )
    cdf = running_counts(counted, keys, "_v", ["_cl", "_cr"], blocks=blocks).withColumnRenamed(
        "total__cl", "n_left").withColumnRenamed("total__cr", "n_right")
    both = (F.col("n_left") > 0) & (F.col("n_right") > 0)
    gap = F.abs(
        F.col("cum__cl") / F.col("n_left").cast("double") - F.col("cum__cr") / F.col("n_right").cast("double")
    ) * (F.col("next_value") - F.col("_v"))
    term = F.when(both & F.col("next_value").isNotNull(), gap).otherwise(F.lit(0.0))
    return cdf.groupBy(*keys).agg(
        F.first("n_left").cast("bigint").alias("n_left"),
        F.first("n_right").cast("bigint").alias("n_right"),
        F.when(F.first(both), F.sum(term)).alias("distance"),
    )


def correlations(series: DataFrame, by: Sequence[str], label: str = "label") -> DataFrame:
    """Pearson correlation of every pair of labels over the times that both have a value.

    ``series`` holds one finite value per ``(*by, label, ts_index)``.  The values of one
    time form a row of at most as many entries as there are labels, so all pairs
    come from one pass.  Returns ``(*by, label_a, label_b, n, correlation)`` with
    ``label_a`` before ``label_b``; the correlation is null for a single time or if either
    side is constant.
    """
    keys = [quoted(b) for b in by]
    at_once = series.groupBy(*keys, "ts_index").agg(
        F.array_sort(F.collect_list(F.struct(F.col(quoted(label)).alias("label"), "value"))).alias("_all"))
    first = at_once.select(*keys, "_all", F.posexplode("_all").alias("_at", "_a"))
    pairs = first.select(*keys, "_a", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("_b"))
    a, b = F.col("_a.value"), F.col("_b.value")
    moves = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return pairs.groupBy(*keys, F.col("_a.label").alias("label_a"), F.col("_b.label").alias("label_b")).agg(
        F.count("*").alias("n"),
        F.when(moves, F.try_divide(F.try_divide(F.covar_pop(a, b), F.stddev_pop(a)), F.stddev_pop(b))).alias("correlation"))


def change_attribution(means: DataFrame, member: str, by: Sequence[str] = ()) -> DataFrame:
    """What each member adds to the monthly change of the mean over all members.

    ``means`` holds ``n`` and the mean ``value`` per ``(*by, month, member)``, months as their first
    day.  Compared with the month before, a member's ``value_effect`` is the change of
    its mean, weighted by its average share of all values, and its ``share_effect``
    the change of that share times how far its average mean lies from the average
    overall mean.  A member missing in one of the months has no share there and
    the other month's mean.  The effects of a month add up to the change of the
    overall mean.  Months without values in the month before give no rows.
    """
    keys = [quoted(b) for b in by]

    def side_by_side(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Each month's row beside that of the month before."""
        sides = F.array(F.struct(F.col("month"), F.lit(1).alias("side")), F.struct(F.add_months("month", 1).alias("month"), F.lit(0).alias("side")))
        moved = rows.select(*names, "n", "value", F.inline(sides))
        at = lambda column, side: F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{column}{side}")
        return moved.groupBy(*names, "month").agg(*[at(c, side) for c in ("n", "value") for side in (0, 1)])

    total = F.sum("n")
    overall = means.groupBy(*keys, "month").agg(total.alias("n"), F.sum(F.col("value") * F.col("n")).alias("_sum"))
    overall = side_by_side(overall.withColumn("value", F.col("_sum") / F.col("n")), keys).where("n0 > 0 AND n1 > 0")
    overall = overall.select(*keys, "month", *[F.col(c).alias(f"all_{c}") for c in ("n0", "n1", "value0", "value1")])
    rows = side_by_side(means, [*keys, quoted(member)]).join(overall, [*by, "month"])
    share0, share1 = (F.coalesce(F.col(f"n{side}"), F.lit(0)) / F.col(f"all_n{side}") for side in (0, 1))
    mean0, mean1 = F.coalesce("value0", "value1"), F.coalesce("value1", "value0")
    from_overall = (mean0 + mean1) / 2 - (F.col("all_value0") + F.col("all_value1")) / 2
    return rows.select(
        *keys, "month", quoted(member), ((share0 + share1) / 2 * (mean1 - mean0)).alias("value_effect"),
        ((share1 - share0) * from_overall).alias("share_effect"))
