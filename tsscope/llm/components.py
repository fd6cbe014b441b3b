"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsscope.plans.workspace import job_dir, write_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``edges (a, b)``: its component's smallest node.

    Alternates two contractions until nothing changes, which takes about
    ``log(n)`` rounds; each round is written to the shared folder, so a lost
    executor costs no earlier round.  No group of neighbours is ever collected.
    """
    spark = edges.sparkSession
    folder = job_dir(spark, "components")
    tidy = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = write_table(tidy, f"{folder}/0")
    state = _state(current)
    round_no = 0
    while True:
        round_no += 1
        current = write_table(_small_star(_large_star(current).distinct()).distinct(), f"{folder}/{round_no}")
        new = _state(current)
        if new == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def _state(edges: DataFrame) -> tuple:
    """A summary that changes whenever the set of links does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
