"""Repairs against a search over all edits; the turns are made up for the test."""

import hashlib
import re
from functools import cache

import numpy as np
import pytest

from tsscope.llm.conversations import Grammar, conversation_reports, diagnose, learn_grammar, repair, summarise

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"  # extra columns with names the operator uses
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, edits and turns of the best repair, by trying every edit from the last turn backwards."""
    @cache
    def best(i, state, inserted):
        ways = []
        if i == len(rows) and state in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 3:
            cost, edits, turns = best(i, NEXT[state], inserted + 1)
            ways.append((3 + cost, "I" + edits, ((NAMES[NEXT[state]], ""), *turns)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, edits, turns = best(i + 1, state, 0)
            ways.append((4 + cost, "D" + edits, turns))
            if fault in ("", "truncated"):
                stays = 3 * (fault == "truncated")
                cost, edits, turns = best(i + 1, NEXT[state], 0)
                ways.append((3 + stays + cost, "R" + edits, ((NAMES[NEXT[state]], text), *turns)))
                if role[:1] == NEXT[state] or role[:1] == "s" and not state:
                    cost, edits, turns = best(i + 1, role[:1], 0)
                    ways.append((stays + cost, "K" + edits, ((role, text), *turns)))
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0)


def report(turns):
    turns = sorted(((t is not None, t or 0, r or " ", x or (" " if x is None else "")) for t, r, x in turns))
    seen, rows = set(), []
    for _, _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for known, t, _, _ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [f for _, _, f in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, repaired = cheapest(tuple(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits, digest)


@pytest.fixture(scope="module")
def conversations():
    rng = np.random.default_rng(6)
    texts = ["Made up.", "Cut", "Why?", "", " \n", "Yes!\n", "a.b", None]
    made = {}
    for i in range(400):
        n = int(rng.integers(1, 11))
        roles = rng.choice(np.array(["user", "assistant", "system", "tool", None], object), n, p=[0.4, 0.4, 0.1, 0.05, 0.05])
        made[i] = [(int(rng.integers(0, 14)) if rng.random() < 0.95 else None, r, (texts * 3 + [f"t{k}." for k in range(40)])[rng.integers(64)]) for r in roles]
    for i in range(400, 700):  # one conversation over and over
        made[i] = [(0, "user", "Hello."), (1, "assistant", "Hello."), (1, "assistant", "Hello.")]
    made[None] = [(None, None, None), (None, "user", "x" * 3_000_000 + ".")]
    made[701] = [(t, ("user", "assistant", "user")[t % 3], f"Turn {t}.") for t in range(150)]
    return made


def test_reports_equal_a_search_over_all_edits(spark, conversations):
    rows = [(i, *t, "x", 1) for i, turns in conversations.items() for t in turns]
    found = conversation_reports(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert got.keys() == conversations.keys()
    wrong = {i: (got[i], report(t), t) for i, t in conversations.items() if got[i] != report(t)}
    assert not wrong, list(wrong.values())[0]


def test_repaired_turns_are_sound(spark, conversations):
    rows = [(i, *t, "x", 1) for i, turns in conversations.items() for t in turns]
    diagnosed = diagnose(spark.createDataFrame(rows, SCHEMA), "conv_id", "turn", "role", "text")
    left = {}
    for r in sorted(repair(diagnosed, summarise(diagnosed)).where("edit != 'D'").collect(), key=lambda r: r["step"]):
        left.setdefault(r["conv_id"], []).append(r["role"][0])
    assert all(re.fullmatch("s?(ua)+", "".join(roles)) for roles in left.values())


def test_long_conversations_share_symbols(spark):
    turn = "ei"  # a user's and an assistant's sound turn
    grammar = learn_grammar(spark.createDataFrame([(turn * 5000,), (turn * 5000 + "e",)], "pattern string"))
    assert len(grammar.shortened(turn * 5000)) < 20
    assert grammar.audit(turn * 5000 + "e") == "K" * 10_001 + "I"
    assert Grammar().audit("ie") == grammar.audit("ie")


def test_no_conversations(spark):
    assert conversation_reports(spark.createDataFrame([], SCHEMA)).count() == 0
