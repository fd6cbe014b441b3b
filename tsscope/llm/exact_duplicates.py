"""Documents whose texts are equal but for white space, found by progressive refinement.

Documents are grouped by length first.  Those that share it are grouped by a
hash of their beginning as well, and only texts that share both are read again
in full and grouped by the hash of their whole content.  No step moves a text:
the survivors of the first two are marked in a bitmap that the last one looks
up while it reads the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a text that its second grouping looks at.
PREFIX_CHARS = 256
#: Bits of the bitmap per surviving group, and at most (32 MB).  A fuller bitmap lets more texts be hashed in full; the
#: result stays the same.
BITS_PER_GROUP, MOST_BITS = 16, 1 << 28
_SEGMENT = 1 << 15  # bits of one bitmap of Spark's


def one_space(text: Column) -> Column:
    """The text with every run of white space as one space (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _is_marked(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.bit_get(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, doc_id: str, text: str, keep: Sequence[str | Column]) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    Returns the columns ``keep``, then ``keep_id`` (the id of the row of the
    group that stays), ``group_size`` (rows of the group) and ``kept`` (whether
    this row stays).  The row with the smallest id stays; null ids come last,
    and of rows with the same id exactly one stays.  Null and empty texts form
    a group of their own, as do texts of white space only.  An empty table
    gives no rows.  Other columns of ``docs`` don't matter.
    """
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(doc_id).alias("id"), one_space(F.col(text)).alias("text"))
    chars, beginning = F.length("text"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS))

    sizes = rows.select(chars.alias("chars"), beginning.alias("beginning")).checkpoint()
    shared_length = sizes.groupBy("chars").count().where("count > 1")
    alike = sizes.groupBy("chars", "beginning").count().where("count > 1").join(shared_length, "chars", "left_semi")
    bits = _SEGMENT
    groups = alike.count()
    while bits < min(MOST_BITS, groups * BITS_PER_GROUP):
        bits *= 2

    place = F.pmod(F.xxhash64("chars", "beginning"), F.lit(bits))
    segment, bit = (place / _SEGMENT).cast("int").alias("segment"), (place % _SEGMENT).alias("bit")
    marked = alike.select(segment, bit).groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bitmap"))

    looked_up = rows.withColumns({"chars": chars, "beginning": beginning}).select("*", segment, bit)
    looked_up = looked_up.join(F.broadcast(marked), "segment", "left")  # MOST_BITS bounds its size
    alone = F.concat_ws(":", "chars", "beginning")
    content = F.when(_is_marked(F.col("bitmap"), F.col("bit")), F.sha2(F.col("text").cast("binary"), 256)).otherwise(alone)
    hashed = looked_up.select("doc", "id", F.monotonically_increasing_id().alias("row"), content.alias("content")).checkpoint()

    # written, so that the join below deals out its own rows and can split a large group
    first = F.min(F.struct(F.isnull("id").alias("last"), "id", "row"))
    copies = hashed.groupBy("content").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1").checkpoint()
    return hashed.join(copies, "content", "left").select(
        "doc.*",
        F.when(F.isnull("size"), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
