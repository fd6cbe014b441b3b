"""Divergence of sources against sums over all terms and pairs."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tsscope.llm import divergence
from tsscope.llm.divergence import pair_prices, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"  # extra columns with names the operator uses


def share(count, size):
    return 1 + 10**9 * (count + 2) // size


def price(p, q):
    return (p - q) ** 2 // (p + q)


def expected(rows, least, top):
    uses, held_by = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        held_by[lang or ""].update(set(terms))
    out = set()
    for lang in held_by.keys() | {g[0] for g in uses}:
        kept = [t for t, n in held_by[lang].items() if n >= least]
        groups = {s: c for (l, s), c in uses.items() if l == lang}
        whole = sum(groups.values(), Counter())
        size = {s: sum(c[t] for t in kept) + 2 * len(kept) for s, c in groups.items()}
        q = {t: share(whole[t], sum(whole[x] for x in kept) + 2 * len(kept)) for t in kept}
        p = {s: {t: share(c[t], size[s]) for t in kept} for s, c in groups.items()}
        for s, c in groups.items():
            parts = {"pair": [(o, sum(price(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s],
                     "term": [(t, price(p[s][t], q[t])) for t in kept if c[t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, *x, i + 1) for i, x in enumerate(items) if part == "pair" or i < top}
    return out


@pytest.mark.parametrize("block", [4096, 16])
def test_equals_sums_over_all_terms(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "xyzéß日"] + ["Big", "BIG's", "É", "a_b"]
    rows = []
    for i in range(400):
        lang, source = f"l{i % 2}", f"s{int(rng.integers(0, 11)) ** 2 // 10}"
        some = rng.choice(words, int(rng.integers(0, 25)), p=(w := 1.0 / (1 + np.arange(len(words)) + 5 * (i % 3))) / w.sum())
        rows.append((" ".join(some), lang, source))
    rows += [(None, "l0", "none"), ("", None, None), ("few words", "l3", "a"), ("", "l3", "b"), ("1 2 3", "l1", "s0"), rows[5], rows[5]]
    rows += [("Long text " * 200_000, "l0", "s1")]
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA)
    found = source_divergence(docs, "text", "lang", "source")
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, 10, 10)


def test_large_sparse_matrix_equals_all_pairs():
    rng = np.random.default_rng(4)
    counts = np.zeros((37, 700), np.int64)
    counts[:9, :300] = rng.integers(0, 9, (9, 300))
    counts[20:22, 650:] = 10**10
    sizes = counts.sum(1) + 1400
    row, column = np.nonzero(counts)
    p = np.array([[share(int(c), int(s)) for c in line] for line, s in zip(counts, sizes)])
    brute = ((p[:, None] - p[None]) ** 2 // (p[:, None] + p[None])).sum(-1)
    found = pair_prices(row, column, counts[row, column], sizes, 700)
    assert (np.triu(found, 1) == np.triu(brute, 1)).all()


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA), "text", "lang", "source").count() == 0
