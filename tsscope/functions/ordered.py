"""Running sums in value order per key, without one task per key.

A window ``partitionBy(key).orderBy(value)`` puts every value of a key in
one task; if one feed holds a third of all readings, that task holds a third
of the data.  :func:`running_counts` splits each key's values into blocks, runs
the window per ``(key, block)`` and adds block offsets from a small table of
block totals, which gives the same exact running sums.

A value's block is the value rounded to a few binary digits.  It depends on
nothing else, so retried tasks and other partitionings give the same blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCKS = 64  # per doubling of the value
_LARGE = 1e280  # values beyond share a block on either side


def _block_of(value: Column, blocks: int) -> Column:
    """The value rounded to ``log2(blocks) + 1`` significant binary digits, which keeps the order of values.

    Adding and subtracting a large multiple of the value drops its last digits.
    """
    v = value.cast("double")
    multiple = v * F.lit(float(2 ** (52 - (blocks - 1).bit_length()) + 1))
    return F.when(F.abs(v) < _LARGE, multiple - (multiple - v)).otherwise(F.signum(v) * F.lit(2 * _LARGE))


def running_counts(
    counted: DataFrame,
    keys: Sequence[str],
    value: str,
    count_cols: Sequence[str],
    blocks: int = DEFAULT_BLOCKS,
    with_next: bool = True,
) -> DataFrame:
    """Exact inclusive running sums of ``count_cols`` per key in ``value`` order.

    ``counted`` must hold one row per distinct ``(keys, value)``.  Returns its
    rows plus, for every count column ``c``, ``cum_<c>`` (running sum) and
    ``total_<c>`` (the key's total), and, with ``with_next``, ``next_value``,
    the next larger value of the same key (null for the largest).

    Every doubling of the value is split into ``blocks`` ranges, rounded up to a
    power of two; 1 leaves each key whole.
    """
    keys = list(keys)
    with_block = counted.withColumn("_blk", _block_of(F.col(value), blocks) if blocks > 1 else F.lit(0.0))

    in_block = Window.partitionBy(*keys, "_blk").orderBy(value)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_block.select(
        "*",
        *[F.sum(c).over(upto).alias(f"_lc_{c}") for c in count_cols],
        *([F.lead(value).over(in_block).alias("_lead")] if with_next else []),
    )

    # Block totals, offsets and key totals: a small table of (keys x blocks)
    # rows; its input shuffle is the same as the window's and is reused.
    totals = local.groupBy(*keys, "_blk").agg(
        *[F.max(f"_lc_{c}").alias(f"_bt_{c}") for c in count_cols],
        *([F.min(value).alias("_first")] if with_next else []),
    )
    by_block = Window.partitionBy(*keys).orderBy("_blk")
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    whole_key = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_blk",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in count_cols],
        *[F.sum(f"_bt_{c}").over(whole_key).alias(f"total_{c}") for c in count_cols],
        *([F.lead("_first").over(by_block).alias("_next_first")] if with_next else []),
    )
    joined = local.join(offsets, keys + ["_blk"])
    return joined.select(
        *[F.col(c) for c in counted.columns],
        *[(F.col(f"_off_{c}") + F.col(f"_lc_{c}")).alias(f"cum_{c}") for c in count_cols],
        *[F.col(f"total_{c}") for c in count_cols],
        *([F.coalesce(F.col("_lead"), F.col("_next_first")).alias("next_value")] if with_next else []),
    )
