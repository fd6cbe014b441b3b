"""Personal data by fixed formats and by bootstrapped contextual extraction.

Spans in a well-known format (e-mail and IP addresses, card and phone numbers)
are the seeds.  The words before a seed are a pattern.  Patterns and the
identifiers they precede form a graph: a pattern is as reliable as its
identifiers on average, an identifier as its best pattern, and a few rounds
settle both.  Reliable patterns then mark identifiers that no format covers,
such as a phone number without a country code.  Everything is a Spark SQL
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsscope.plans.workspace import job_dir, write_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
#: The formats; possessive forms match what greedy ones would, without backtracking in long runs.
_FORMATS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # strings that may be an identifier if a reliable pattern precedes them
    "other": r"(?<![\w+.@-])\(?[0-9][0-9() ./-]{5,}[0-9](?!\w)|(?<!\w)[\w.]{2,64} ?[\[(]at[\])] ?[\w.-]{4,}",
}
#: A cheap test that every text with a match passes.
_GUARDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "other": r"[0-9].{5}|[\[(]at[\])]"}
#: Least and most digits of an identifier that a pattern may mark.
_DIGITS = {"email": (0, 64), "phone": (7, 15), "card": (12, 19)}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.transform(F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    count = F.length(_digits(value))
    small = F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(kind == "ip", small).when(kind == "card", count.between(12, 19) & _luhn(value))
        .when(kind == "phone", count.between(9, 15)).otherwise(True)
    )


def _matches(text: Column) -> Column:
    """Of each kind with a match: the matched values, and length and last words of the text before each."""
    kinds = []
    for kind, pattern in _FORMATS.items():
        before = F.transform(F.split(text, pattern, -1), lambda b: F.struct(
            F.length(b).alias("gap"), F.lower(F.regexp_extract(F.right(b, F.lit(48)), r"(\p{L}+\W{1,3}\p{L}+|\p{L}+)\W{0,3}$", 1)).alias("lead")
        ))
        found = F.struct(
            F.lit(kind).alias("kind"), before.alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")
        )
        kinds.append(F.when(text.rlike(_GUARDS[kind]), found))
    return F.filter(F.array(*kinds), lambda k: k.isNotNull() & (F.size(k["values"]) > 0))


def _located(docs: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """One row per match with its place in code points; a text without any gives one row of nulls."""
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *[c.alias(n) for n, c in keep.items()], F.col(text).alias("_text"))
    kinds = rows.select("_row", *keep, F.explode_outer(_matches(F.col("_text"))).alias("k"))
    each = kinds.select("_row", *keep, F.col("k.kind").alias("kind"), F.posexplode_outer(F.arrays_zip("k.before", "k.values")))
    so_far = Window.partitionBy("_row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("col.values")
    end = F.sum(F.col("col.before.gap") + F.coalesce(size, F.lit(0))).over(so_far)
    return each.select(
        "_row", *keep, "kind", (end - size).alias("start"), end.alias("end"), F.col("col.values").alias("value"), F.col("col.before.lead").alias("lead")
    ).where("kind is null or value is not null")


def _reliable(found: DataFrame, rounds: int, least: float, support: int) -> DataFrame:
    """``(pattern, kind)`` of the patterns that mark identifiers of one kind."""
    patterns = F.array_distinct(F.array("lead", F.regexp_extract("lead", r"(\p{L}+)$", 1)))
    graph = found.where("value is not null and lead != ''").select(
        F.explode(patterns).alias("pattern"), "kind", F.xxhash64("value").alias("instance")
    ).distinct()
    sizes = graph.groupBy("pattern").agg(F.count_distinct("instance").alias("n"))
    seeds = graph.where("kind != 'other'")
    scored = seeds.withColumn("score", F.lit(1.0))
    for left in reversed(range(rounds)):
        votes = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("votes"), F.count("*").alias("members"))
        patterns_now = votes.join(sizes, "pattern").where(F.col("members") >= support).select(
            "pattern", "kind", (F.col("votes") / (F.col("n") + 1)).alias("trust")
        ).where(F.col("trust") >= least)
        if left:
            marked = graph.where("kind = 'other'").drop("kind").join(patterns_now, "pattern")
            best = marked.groupBy("instance", "kind").agg(F.max("trust").alias("score"))
            again = graph.where("kind = 'other'").drop("kind").join(best, "instance").select("pattern", "kind", "instance", "score")
            scored = seeds.withColumn("score", F.lit(1.0)).unionByName(again)
    return patterns_now.select("pattern", "kind")


def personal_spans(
    docs: DataFrame, text: str, keep: dict[str, Column], rounds: int = 3, least: float = 0.6, support: int = 5
) -> DataFrame:
    """One row per span of personal data: ``keep``, ``kind``, ``start``, ``end``, ``found_by``.

    ``start`` and ``end`` count code points, the end exclusive.  ``found_by`` is
    ``format`` or ``context``.  A text without spans, null or empty ones
    included, gives one row whose ``kind`` is null, so every input row is
    represented; ``_row`` tells rows apart.  A pattern marks identifiers if
    ``support`` different ones of a kind follow it and make up at least the
    share ``least`` of all that do.
    """
    located = write_table(_located(docs, text, keep), job_dir(docs.sparkSession, "personal-data"))
    found = located.where((F.col("kind") == "other") | F.col("kind").isNull() | _valid(F.col("kind"), F.col("value")))
    formats = found.where("kind != 'other'")

    order = Window.partitionBy("_row").orderBy("start")
    known = F.col("kind") != "other"
    free = found.where("kind is not null").withColumn(
        "_before", F.max(F.when(known, F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0))
    ).withColumn("_after", F.min(F.when(known, F.col("start"))).over(order.rangeBetween(0, Window.unboundedFollowing)))
    free = free.where((F.col("kind") == "other") & (F.coalesce("_before", F.lit(0)) <= F.col("start")) & (F.coalesce("_after", "end") >= F.col("end")))
    trusted = _reliable(formats.unionByName(free.select(formats.columns)), rounds, least, support)
    count = F.length(_digits(F.col("value")))
    fits = F.lit(False)
    for kind, (low, high) in _DIGITS.items():
        fits = fits | ((F.col("trusted.kind") == kind) & count.between(low, high) & (F.col("value").contains("at") == F.lit(kind == "email")))
    added = (
        free.select("_row", *keep, "start", "end", "value", F.explode(F.array_distinct(F.array("lead", F.regexp_extract("lead", r"(\p{L}+)$", 1)))).alias("pattern"))
        .join(trusted.alias("trusted"), "pattern").where(fits)
        .groupBy("_row", *keep, "start", "end").agg(F.min("trusted.kind").alias("kind"))
    )
    columns = ["_row", *keep, "kind", "start", "end"]
    every = located.select("_row", *keep).distinct().select("_row", *keep, *[F.lit(None).cast(t).alias(n) for n, t in (("kind", "string"), ("start", "long"), ("end", "long"))])
    return (
        formats.where("kind is not null").select(*columns, F.lit("format").alias("found_by"))
        .unionByName(added.select(*columns, F.lit("context").alias("found_by")))
        .unionByName(every.select(*columns, F.lit(None).cast("string").alias("found_by")))
    )


def redact(docs: DataFrame, text: str) -> DataFrame:
    """The same rows with every span of personal data replaced by its kind, like ``[email]``.

    Rows without spans keep their text, null and empty ones included.
    """
    key = F.sha2(F.col(text).cast("binary"), 256)
    spans = personal_spans(docs, text, {"_key": key}).where("kind is not null").select("_key", "kind", "start", "end").distinct()
    earlier = Window.partitionBy("_key").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    cuts = spans.withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0))).where("end > done").groupBy("_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "done", "kind"))).alias("_cuts")
    )
    part = lambda a, b: F.substr(F.col(text), (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    pieces = F.transform("_cuts", lambda c: F.concat(part(c["done"], c["start"]), F.lit("["), c["kind"], F.lit("]")))
    tail = F.substr(F.col(text), (F.array_max(F.col("_cuts.end")) + 1).cast("int"), F.length(text))
    clean = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.concat(F.array_join(pieces, ""), tail))
    columns = [F.col(f"`{c}`") if c != text else clean.alias(text) for c in docs.columns]
    return docs.withColumn("_key", key).join(cuts, "_key", "left").select(*columns)
