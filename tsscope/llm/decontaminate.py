"""Finds benchmark questions in documents, also with their numbers, names and units changed.

Texts are turned into templates: numbers, names and units after a number become
typed placeholders.  Hashes of short template windows find candidate places,
where item and document are then aligned word by word; where a placeholder hides
different values, each value must be replaced by the same one throughout.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, NAME, UNIT = "⟨n⟩", "⟨p⟩", "⟨u⟩"
#: Words that count as a unit when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi inches feet miles metres meters kilometres kilometers mg g kg t lb oz grams kilograms pounds "
    "ml l litres liters gallons s sec min h hr hours minutes seconds days weeks months years percent dollars euros cents "
    "degrees volts watts joules newtons hz khz mhz"
).split()
#: Most benchmark windows that are broadcast; beyond it both sides are shuffled by window.
BROADCAST_WINDOWS = 1_000_000
#: With fewer words beside its placeholders a template fits too much; such items are compared by their own words.
PLAIN_WORDS = 4
_GAP = r"[\s\p{Punct}]+"
_NAME_GAP = r"(?<![^\s\p{Punct}])(\p{Lu}\p{Ll}+)(?:\s+|-)(?=\p{Lu}\p{Ll}+(?![^\s\p{Punct}]))"


def _plain(text: Column) -> Column:
    """Words without punctuation; a number with decimals or thousands is one word."""
    joined = F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", "·")).otherwise(text)
    return F.split(F.trim(F.regexp_replace(joined, _GAP, " ")), " ")


def _words(text: Column) -> Column:
    """Like ``_plain``, and a name of several words is one word."""
    return _plain(F.regexp_replace(text, _NAME_GAP, "$1·"))


def _template(text: Column) -> Column:
    """The words of a text with placeholders, as many as ``_words`` gives."""
    spaced = F.concat(F.array_join(_words(text), " "), F.lit(" "))
    # possessive: a greedy group goes one call deeper for each part, and long lists of names or numbers overflow the stack
    named = F.regexp_replace(spaced, r"(?<![^ ])\p{Lu}\p{Ll}++(?:·\p{Lu}\p{Ll}++)*+ ", f"{NAME} ")
    numbered = F.regexp_replace(named, "[0-9]++(?:·[0-9]++)*+", NUMBER)
    units = F.regexp_replace(numbered, f"(?i)(?<={NUMBER} )(?:{'|'.join(UNITS)}) ", f"{UNIT} ")
    return F.split(F.lower(F.rtrim(F.when(spaced.rlike("[0-9]"), units).otherwise(named))), " ")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, not at each place that uses it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column, sizes: list[int], literal: bool) -> Column:
    """``(pos, hash)`` of the windows of each size that start at each word; templates and own words differ in hash."""

    def cut(w: Column, size: int) -> Column:
        starts = F.when(F.size(w) >= size, F.sequence(F.lit(0), F.size(w) - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("pos"), F.xxhash64(F.lit(literal), *[F.get(w, i + j) for j in range(size)]).alias("hash")))

    return _let(words, lambda w: F.concat(*[cut(w, size) for size in sizes]))


def _values(item: Column, doc: Column, name: Column, first: Column, last: Column) -> Column:
    """The values that a placeholder stands for, without capitalised words around a name that belong to the text."""
    outside = (first & F.endswith(doc, F.concat(F.lit("·"), item))) | (last & F.startswith(doc, F.concat(item, F.lit("·"))))
    head = F.substring_index(item, "·", 1)
    shared = F.contains(item, F.lit("·")) & F.startswith(doc, F.concat(head, F.lit("·")))
    rest = lambda value: F.substr(value, F.length(head) + 2)
    return (
        F.when(name & outside, F.struct(item.alias("iw"), item.alias("dw")))
        .when(name & shared, F.struct(rest(item).alias("iw"), rest(doc).alias("dw")))
        .otherwise(F.struct(item.alias("iw"), doc.alias("dw")))
    )


def _aligned(iw: Column, it: Column, dw: Column, dt: Column, shift: Column, edits: Column) -> Column:
    """``(edits, replaced, slots)`` of the best alignment near ``shift``, null beyond ``edits``.

    The state holds the best alignment so far for each offset between item and
    document from ``shift - edits`` to ``shift + edits``.
    """
    cell = "struct<edits:int,replaced:int,slots:array<struct<iw:string,dw:string>>>"
    start = F.struct(F.lit(0).alias("edits"), F.lit(0).alias("replaced"), F.array().cast("array<struct<iw:string,dw:string>>").alias("slots")).cast(cell)
    worse = lambda c: F.when(c["edits"] < edits, F.struct((c["edits"] + 1).alias("edits"), c["replaced"].alias("replaced"), c["slots"].alias("slots")))

    def with_value(c: Column, pair: Column) -> Column:
        clash = F.exists(c["slots"], lambda p: (p["iw"] == pair["iw"]) | (p["dw"] == pair["dw"])).cast("int")
        new = F.struct(
            (c["edits"] + clash).alias("edits"), (c["replaced"] + (pair["iw"] != pair["dw"]).cast("int")).alias("replaced"),
            F.array_append(c["slots"], pair).alias("slots"),
        )
        return F.when(F.array_contains(c["slots"], pair), c).when(c["edits"] + clash <= edits, new)

    def step(cells: Column, i: Column) -> Column:
        # words that only the document has lead to the next offsets
        added = F.aggregate(cells, F.array().cast(f"array<{cell}>"), lambda done, c: F.array_append(
            done, F.least(c, worse(F.get(done, F.size(done) - 1)))
        ))
        word, kind = F.get(iw, i), F.get(it, i)

        def cell_at(c: Column, j: Column, all_cells: Column) -> Column:
            at = shift - edits + i + j
            pair = _values(word, F.get(dw, at), kind == NAME, i == 0, i == F.size(it) - 1)
            same = F.when(kind.isin(NUMBER, NAME, UNIT), _let(pair, lambda p: with_value(c, p))).otherwise(c)
            return F.least(F.when(c.isNotNull() & (F.get(dt, at) == kind), same).otherwise(worse(c)), worse(F.get(all_cells, j + 1)))

        moved = _let(added, lambda a: F.transform(a, lambda c, j: cell_at(c, j, a)))
        return F.when(F.exists(cells, lambda c: c.isNotNull()), moved).otherwise(cells)

    cells = F.transform(F.sequence(F.lit(0), 2 * edits), lambda _: start)
    return F.aggregate(F.sequence(F.lit(0), F.size(it) - 1), cells, step, F.array_min)


def find_leaks(
    docs: DataFrame, doc_id: str, text: str, benchmark: DataFrame, item_id: str, item_text: str,
    window: int = 5, similarity: float = 0.8,
) -> DataFrame:
    """``(doc_id, item_id, similarity, replaced)``: documents that hold a benchmark item.

    ``similarity`` is one less the share of the item's words that were changed,
    dropped or added in the document, placeholders of one type counting as equal
    if values are replaced consistently; ``replaced`` counts the distinct values
    that differ.  A document holds an item if the similarity reaches the
    parameter.  An item is cut into one piece more than it may have changes, so
    one of them is whole in the document; ``window`` is the most words of a piece
    that are looked up.  Items with fewer than ``PLAIN_WORDS`` words beside their
    values are found with the same values only.  Null texts hold nothing, and
    items without words are in none.  Repeated rows give one result per pair of ids.
    """
    own_words = lambda text: F.transform(_plain(text), F.lower)
    source = F.col(item_text)
    templates = benchmark.select(
        F.col(item_id).alias("item_id"), own_words(source).alias("own"), _words(source).alias("iw"), _template(source).alias("it")
    ).where("own != array('')")
    values = F.filter("it", lambda w: w.isin(NUMBER, NAME, UNIT))
    literal = F.size("it") - F.size(values) < PLAIN_WORDS
    items = templates.select(
        "item_id", literal.alias("literal"), F.when(literal, F.col("own")).otherwise(F.col("iw")).alias("iw"),
        F.when(literal, F.col("own")).otherwise(F.col("it")).alias("it"),
    ).withColumn("n", F.size("it")).withColumn("edits", F.floor(F.col("n") * (1 - similarity) + 1e-9).cast("int"))
    items = items.withColumn("size", F.least(F.floor(F.col("n") / (F.col("edits") + 1)).cast("int"), F.lit(window)))

    kinds = sorted(tuple(r) for r in items.select("literal", "size").distinct().collect())  # at most two per window length
    pieces = F.transform(F.sequence(F.lit(0), F.col("edits")), lambda p: F.floor(p * F.col("n") / (F.col("edits") + 1)).cast("int"))
    of_item = F.coalesce(*[
        F.when((F.col("literal") == own) & (F.col("size") == size), _windows(F.col("it"), [size], own)) for own, size in kinds
    ]) if kinds else F.array().cast("array<struct<pos:int,hash:bigint>>")
    item_windows = items.select("item_id", "literal", "n", "edits", pieces.alias("pieces"), F.explode(of_item).alias("w")).where(
        F.array_contains("pieces", F.col("w.pos"))
    ).select("item_id", "literal", "n", "edits", F.col("w.pos").alias("item_pos"), F.col("w.hash").alias("hash")).distinct()
    if item_windows.count() <= BROADCAST_WINDOWS:
        item_windows = F.broadcast(item_windows)

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    of_doc = [
        F.coalesce(_windows(words(F.col("text")), sizes, own), F.array().cast("array<struct<pos:int,hash:bigint>>"))
        for own, words in ((False, _template), (True, own_words)) if (sizes := [size for kind, size in kinds if kind == own])
    ]
    every = F.concat(*of_doc) if len(of_doc) > 1 else of_doc[0] if of_doc else F.array().cast("array<struct<pos:int,hash:bigint>>")
    places = (
        texts.select("doc_id", F.explode(every).alias("w"))
        .select("doc_id", F.col("w.pos").alias("pos"), F.col("w.hash").alias("hash")).join(item_windows, "hash")
        .select("doc_id", "item_id", "literal", "n", "edits", (F.col("pos") - F.col("item_pos")).alias("shift")).distinct()
    )

    # the words of the document around those of the item, for documents with a candidate place only
    spots = places.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "literal", "n", "edits", "shift")).alias("spots"))
    here = texts.join(spots, "doc_id").select(
        "doc_id", "spots", _words(F.col("text")).alias("dw"), _template(F.col("text")).alias("dt"),
        F.when(F.exists("spots", lambda s: s["literal"]), own_words(F.col("text"))).alias("own"),
    ).select("doc_id", "dw", "dt", "own", F.explode("spots").alias("s")).select("doc_id", "dw", "dt", "own", "s.*")
    first = F.greatest(F.col("shift") - F.col("edits"), F.lit(0))
    cut = lambda words: F.slice(F.when(F.col("literal"), F.col("own")).otherwise(F.col(words)), first + 1, F.col("n") + 2 * F.col("edits"))
    beside = here.select(
        "doc_id", "item_id", "n", "edits", (F.col("shift") - first).alias("shift"), cut("dw").alias("dw"), cut("dt").alias("dt")
    ).join(items.select("item_id", "iw", "it", "n"), ["item_id", "n"])
    judged = beside.select(
        "doc_id", "item_id", "n", _aligned(*[F.col(c) for c in ("iw", "it", "dw", "dt", "shift", "edits")]).alias("a")
    ).where("a is not null")
    best = judged.groupBy("doc_id", "item_id").agg(
        F.max(F.struct(((F.col("n") - F.col("a.edits")) / F.col("n")).alias("similarity"), (-F.col("a.replaced")).alias("kept"))).alias("b")
    )
    return best.select("doc_id", "item_id", F.col("b.similarity").alias("similarity"), (-F.col("b.kept")).alias("replaced"))
