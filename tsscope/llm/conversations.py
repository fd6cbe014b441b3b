"""Repair of conversations whose turns are missing, repeated, cut off or out of role.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  :func:`repair` finds the cheapest edits that
lead there.  Conversations repeat the same few patterns of roles and faults, so
the work is shared: Spark counts adjacent symbols over all patterns and replaces
the most frequent pairs by new symbols, round after round (Re-Pair).  Each
symbol stands for a stretch of turns and has one matrix with the cheapest
edits between any two states of a conversation, made from the matrices of its
two parts; a whole conversation is the product of the few symbols left of it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What can be wrong with a turn; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Costs of edits, and of a truncated turn that stays.
REROLE, DELETE, INSERT, STAYS_TRUNCATED = 3, 4, 3, 3
#: New symbols in each round, and rounds: a symbol of the last one stands for up to 2^16 turns.
SYMBOLS_PER_ROUND, ROUNDS = 256, 16
_REMEMBERED = 100_000  # patterns

# states of a conversation: nothing yet, after a system, a user's, an assistant's turn
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # by an inserted or changed turn
_CLOSING = (0, 2, 1, 0)  # turns to insert at the end
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}

Rope = str | tuple  # a text, or two ropes one after the other
Matrix = dict[tuple[int, int], tuple[int, Rope]]  # cost and edits by first and last state


def _letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += part[::-1]


def _comes_first(a: Rope, b: Rope) -> bool:
    if a is b:
        return False
    rest = _letters(b)
    for x in _letters(a):
        y = next(rest, "")
        if x != y:
            return x < y
    return next(rest, "") != ""


def _offer(matrix: Matrix, way: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keeps the cheaper way, of equal ones the first in ASCII order.

    Inserted turns stand before the turn that follows them, so of two ways
    through the same turns none begins with the other, and the best whole is
    made of best parts.
    """
    known = matrix.get(way)
    if known is None or cost < known[0] or cost == known[0] and _comes_first(edits, known[1]):
        matrix[way] = cost, edits


def _turn_matrix(symbol: int) -> Matrix:
    """The edits of a single turn, with up to two turns inserted before it."""
    role, fault = divmod(symbol, 4)
    stays = STAYS_TRUNCATED if fault == TRUNCATED else 0
    matrix: Matrix = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            _offer(matrix, (start, state), cost + DELETE, edits + "D")
            if fault not in (BLANK, DUPLICATE):
                _offer(matrix, (start, _NEXT[state]), cost + REROLE + stays, edits + "R")
                if role + 1 == (_SYSTEM if state == _START and role == 0 else _NEXT[state]):
                    _offer(matrix, (start, role + 1), cost + stays, edits + "K")
            state = _NEXT[state]
    return matrix


def _product(a: Matrix, b: Matrix) -> Matrix:
    matrix: Matrix = {}
    for (start, middle), (cost, edits) in a.items():
        for state in range(4):
            if more := b.get((middle, state)):
                _offer(matrix, (start, state), cost + more[0], (edits, more[1]))
    return matrix


class Grammar:
    """Symbols for frequent stretches of turns, and the cheapest edits of each."""

    def __init__(self):
        self.rounds: list[dict[tuple[int, int], int]] = []
        self.parts: dict[int, tuple[int, int]] = {}
        self._matrices: dict[int, Matrix] = {}
        self._audits: dict[str, str] = {}

    def add_round(self, pairs: list[tuple[int, int]]) -> None:
        new = {pair: 16 + len(self.parts) + i for i, pair in enumerate(pairs)}
        self.rounds.append(new)
        self.parts.update({symbol: pair for pair, symbol in new.items()})

    def shortened(self, pattern: str) -> list[int]:
        """The symbols that stand for a pattern of turns (one letter each)."""
        symbols = [ord(letter) - ord("a") for letter in pattern]
        for new in self.rounds:
            out: list[int] = []
            i = 0
            while i < len(symbols):
                found = new.get((symbols[i], symbols[i + 1])) if i + 1 < len(symbols) else None
                out.append(symbols[i] if found is None else found)
                i += 1 if found is None else 2
            symbols = out
        return symbols

    def matrix(self, symbol: int) -> Matrix:
        if symbol not in self._matrices:
            self._matrices[symbol] = _product(*map(self.matrix, self.parts[symbol])) if symbol in self.parts else _turn_matrix(symbol)
        return self._matrices[symbol]

    def audit(self, pattern: str) -> str:
        """Initials of the cheapest edits: Keep, Rerole, Delete, Insert."""
        if pattern not in self._audits:
            if len(self._audits) >= _REMEMBERED:
                self._audits.clear()
            self._audits[pattern] = self._cheapest(pattern)
        return self._audits[pattern]

    def _cheapest(self, pattern: str) -> str:
        stretch = [self.matrix(symbol) for symbol in self.shortened(pattern)] or [{(_START, _START): (0, "")}]
        while len(stretch) > 1:  # neighbours first, which keeps the ropes shallow
            stretch = [_product(*stretch[i : i + 2]) if i + 1 < len(stretch) else stretch[i] for i in range(0, len(stretch), 2)]
        whole: Matrix = {}
        for (start, state), (cost, edits) in stretch[0].items():
            if start == _START:
                _offer(whole, (_START, _START), cost + INSERT * _CLOSING[state], (edits, "I" * _CLOSING[state]))
        return "".join(_letters(whole[_START, _START][1]))


def diagnose(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its place in the conversation and its first fault.

    Turns are ordered by number, nulls first, then by role and text.  Null roles
    and texts count as one space.  Returns ``conv_id, place, turn, role, text,
    fault, symbol`` and whether the turn's number is new and its role may follow
    the one before.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for n, c in (("role", role), ("text", text))])
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    rows = rows.select(
        "*", F.row_number().over(in_order).alias("place"), initial.alias("initial"),
        F.lag(initial).over(in_order).alias("before"), F.lag("turn").over(in_order).alias("turn_before"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(again, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    role_number = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    return rows.withColumn("fault", fault).select(
        "conv_id", "place", "turn", "role", "text", "fault",
        F.char(role_number * 4 + F.col("fault") + ord("a")).alias("symbol"),
        (F.col("turn").isNotNull() & ~F.equal_null("turn", "turn_before")).alias("new_turn"),
        F.coalesce(F.concat("before", "initial").isin("su", "ua", "au"), F.col("place") == 1).alias("may_follow"))


def summarise(diagnosed: DataFrame) -> DataFrame:
    """Per conversation: counts of what is wrong with it, and ``pattern``, one letter for each turn."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return diagnosed.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        F.count_if(~F.col("may_follow")).alias("illegal"),
        F.array_join(F.transform(in_order, lambda x: x["symbol"]), "").alias("pattern"))


def learn_grammar(patterns: DataFrame) -> Grammar:
    """Symbols for the pairs that are most frequent over all conversations, round after round."""
    patterns = patterns.groupBy("pattern").count().checkpoint()
    grammar = Grammar()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for pattern, times in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                symbols = grammar.shortened(pattern)
                for pair in zip(symbols, symbols[1:]):
                    found[pair] += times
            columns = [[a for a, _ in found], [b for _, b in found], list(found.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])

    while len(grammar.rounds) < ROUNDS:
        counted = patterns.mapInArrow(pairs, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
        frequent = counted.where("n > 1").orderBy(F.desc("n"), "a", "b").limit(SYMBOLS_PER_ROUND).collect()
        if not frequent:
            break
        grammar.add_round([(r["a"], r["b"]) for r in frequent])
    return grammar


def _conversations(batches: Iterator[pa.RecordBatch], schema: pa.Schema, start: Callable) -> Iterator[pa.RecordBatch]:
    """Runs through sorted rows of whole conversations, however long.

    ``start`` gives a new conversation's pair of functions: the first takes a row
    and returns rows, the second is called after the last and returns rows too.
    """
    current, each, end = object(), None, None
    for batch in batches:
        out: list[tuple] = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != current:
                out += end() if end else []
                current, (each, end) = conv_id, start(conv_id)
            out += each(*row)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)
    if end:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in end()], schema)


def repair(diagnosed: DataFrame, patterns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in order, with the turns that they leave.

    ``patterns`` holds each conversation's ``pattern``.  Returns ``conv_id, step, edit,
    cost, role, text``; ``edit`` is ``K``, ``R``, ``D`` or ``I`` for a turn kept, given another
    role, deleted (shown as it was) or inserted.  Of equally cheap repairs the one
    whose edits come first in ASCII order is taken.
    """
    grammar = learn_grammar(patterns)
    id_type = diagnosed.schema["conv_id"].dataType

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start(conv_id):
            state, step, audit, faults = _START, 0, "", ""

            def inserted() -> Iterator[tuple]:
                nonlocal state, step
                while audit[step : step + 1] == "I":
                    state, step = _NEXT[state], step + 1
                    yield conv_id, step, "I", INSERT, _ROLE[state], ""

            def each(place, role, text, pattern):
                nonlocal state, step, audit, faults
                if place == 0:
                    audit, faults = grammar.audit(pattern), pattern
                    return
                yield from inserted()
                edit, step = audit[step], step + 1
                cost = {"K": 0, "R": REROLE, "D": DELETE}[edit]
                if edit != "D":
                    cost += STAYS_TRUNCATED * ((ord(faults[place - 1]) - ord("a")) % 4 == TRUNCATED)
                    state = _SYSTEM if edit == "K" and role[:1] == "s" else _NEXT[state]
                    role = role if edit == "K" else _ROLE[state]
                yield conv_id, step, edit, cost, role, text

            return each, inserted

        names = ["conv_id", "step", "edit", "cost", "role", "text"]
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
            yield from _conversations(_again(first, batches), pa.schema(list(zip(names, types))), start)

    rows = diagnosed.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("pattern"))
    first = patterns.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "pattern")
    in_order = rows.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.mapInArrow(edits, f"conv_id {id_type.simpleString()}, step long, edit string, cost long, role string, text string")


def _again(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, edits and digest of the repaired text of each conversation."""
    def start(conv_id):
        digest, audit, total, between = hashlib.sha256(), [], 0, b""

        def each(step, edit, cost, role, text):
            nonlocal total, between
            audit.append(edit)
            total += cost
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            return ()

        return each, lambda: [(conv_id, total, "".join(audit), digest.hexdigest())]

    first = next(batches, None)
    if first is not None:
        types = [first.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        schema = pa.schema(list(zip(["conv_id", "cost", "audit", "repaired_sha256"], types)))
        yield from _conversations(_again(first, batches), schema, start)


def conversation_reports(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with each conversation, what its repair costs, and a digest of the result.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.  ``gaps`` counts turn numbers missing between the first and the
    last, ``illegal`` neighbours whose roles can't follow each other, ``audit`` lists the
    edits' initials.  The digest is the SHA-256 of the repaired turns as ``role:text``,
    one per line.  Turns without a conversation id form one conversation.  An
    empty table gives no rows; other columns of ``turns`` don't matter.
    """
    diagnosed = diagnose(turns, conv_id, turn, role, text)
    summary = summarise(diagnosed).checkpoint()
    repaired = repair(diagnosed, summary.select("conv_id", "pattern"))
    in_order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    digests = in_order.mapInArrow(_digest, f"conv_id {id_type}, cost long, audit string, repaired_sha256 string")
    same = F.equal_null(summary["conv_id"], digests["conv_id"])
    return summary.join(digests, same).select(summary["*"], "cost", "audit", "repaired_sha256").drop("pattern")
