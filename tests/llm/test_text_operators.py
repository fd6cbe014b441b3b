"""Text operators against brute-force versions on small made-up rows, odd rows included."""

import hashlib
import os
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tsscope.llm.decontaminate import find_leaks
from tsscope.llm.jobs import judged_pages
from tsscope.llm.language_id import identify, train_filters
from tsscope.llm.language_model import score_texts
from tsscope.llm.neighbours import nearest
from tsscope.llm.packing import pack
from tsscope.llm.personal_data import personal_spans, redact
from tsscope.llm.quality import score_quality, train_quality
from tsscope.llm.repeats import LENGTH, remove_repeats
from tsscope.llm.simhash import fingerprint, links, near_duplicates
from tsscope.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, fp string, _row int, kind string"  # extra columns with names the operators use


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdeiou"), rng.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    shared = words(rng, 80)
    rows = [words(rng, int(n)) for n in rng.integers(1, 150, 30)]
    rows += [rows[3], rows[3], rows[4] + " x", words(rng, 5) + shared + "é", shared, shared[3:-4] + words(rng, 9), "ab" * 400]
    return [*rows, None, "", "  \n ", "a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "z", 1, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_equal_brute_force(docs, none, texts):
    data = [(t or "").encode() for t in texts]
    strings = [b[i : i + LENGTH] for b in data for i in range(len(b) - LENGTH + 1)]
    seen, twice = set(), set()
    for s in strings:
        (twice if s in seen else seen).add(s)
    found = {r["doc_id"]: r for r in remove_repeats(docs, "text", ["doc_id"]).collect()}
    assert len(found) == len(texts)
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - LENGTH + 1):
            if b[p : p + LENGTH] in twice:
                gone[p : p + LENGTH] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (found[i]["n_removed"], found[i]["kept_sha256"]) == (gone.sum(), hashlib.sha256(kept).hexdigest())
    assert remove_repeats(none, "text", ["doc_id"]).count() == 0


def test_repeats_take_little_memory_outside_tasks(spark):
    rng = np.random.default_rng(5)
    texts = [rng.integers(97, 123, 300_000, dtype=np.uint8).tobytes().decode() for _ in range(20)]  # made up, each stands in two documents
    twice = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    tracemalloc.start()
    try:
        found = remove_repeats(twice, "text", ["doc_id"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 12_000_000
    assert found.agg(F.sum("n_removed")).first()[0] == 40 * 300_000


def test_near_duplicates(docs, none, texts):
    found = {r["doc_id"]: r for r in near_duplicates(docs, "doc_id", "text", 3, 2).collect()}
    assert found[30]["component_id"] == found[31]["component_id"] == 3
    assert found[37]["fp"] == found[38]["fp"] == found[39]["fp"] == 0
    assert fingerprint(b"One  two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert near_duplicates(none, "doc_id", "text", 3, 2).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_what_is_close(spark, max_bits):
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 2**62, 4)
    near = {int(centre[0]) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (90, 2))}
    fps = sorted(near | {int(c) for c in centre} | {int(centre[1]) ^ 1, int(centre[2]) ^ 7})
    root = {f: f for f in fps}

    def top(x):
        return x if root[x] == x else top(root[x])

    def join(pairs):
        for a, b in pairs:
            a, b = sorted((top(a), top(b)))
            root[b] = a
        return {f: top(f) for f in fps}

    made = links(spark.createDataFrame([(f,) for f in fps], "fp long"), max_bits).collect()
    assert all((a ^ b).bit_count() <= max_bits + max_bits % 2 for a, b in made)
    got = join(made)
    root = {f: f for f in fps}
    assert got == join([(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= max_bits])


def test_packing_is_a_round_trip(docs, none, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(docs, "doc_id", "text").collect()
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack(none, "doc_id", "text").count() == 0


def test_personal_data(spark, none):
    # made-up identifiers
    rows = [(i, f"please call Anna on +1 (555) 010-{1000 + i} today", "z", 1, None) for i in range(8)]
    rows += [(8, "please call Anna on 555 010 7788 today", "z", 1, None), (9, "é a.b@mail.example, 10.0.0.300 or 4111111111111111", "z", 1, None), (10, None, "z", 1, None), (11, "", "z", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = personal_spans(docs, "text", {"doc_id": F.col("doc_id")}).where("kind is not null").collect()
    spans = {(r["doc_id"], r["kind"], r["start"], r["end"], r["found_by"]) for r in found}
    assert (8, "phone", 20, 32, "context") in spans
    assert {s for s in spans if s[0] == 9} == {(9, "email", 2, 18, "format"), (9, "card", 34, 50, "format")}
    clean = {r["doc_id"]: r["text"] for r in redact(docs, "text").collect()}
    assert clean[8] == "please call Anna on [phone] today" and clean[10] is None and clean[11] == ""
    assert clean[9] == "é [email], 10.0.0.300 or [card]"
    assert redact(none, "text").columns == none.columns and redact(none, "text").count() == 0


def test_leaks_with_changed_values(spark, none):
    item = "If Maria walks 12 km in 3 hours and rests for 3 minutes how far does Maria get in one day of steady walking"
    changed = item.replace("Maria", "Peter").replace("12", "40").replace("3", "7")
    mixed = changed.replace("Peter get", "Oskar get").replace("7 minutes", "8 minutes").replace("steady", "slow")
    rows = [(1, "Some words before. " + changed + " and after", "z", 1, None), (2, "nothing of the kind " * 20, "z", 1, None), (3, None, "z", 1, None), (4, item, "z", 1, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_leaks(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", benchmark, "item_id", "text").collect()}
    assert set(found) == {(1, 7), (4, 7)} and found[1, 7]["replaced"] == 3 and found[4, 7]["replaced"] == 0
    strict = find_leaks(spark.createDataFrame([(1, mixed, "z", 1, None)], SCHEMA), "doc_id", "text", benchmark, "item_id", "text", similarity=0.95)
    assert strict.count() == 0
    assert find_leaks(none, "doc_id", "text", benchmark, "item_id", "text").count() == 0


def leaks_of(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, "doc_id", "text", spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), "item_id", "text")
    return {(r["doc_id"], r["item_id"]): (round(r["similarity"], 3), r["replaced"]) for r in found.collect()}


def test_leaks_beside_long_lists(spark):
    item = "which of the old wooden bridges over the canal was built first by the masons"
    texts = ["Anna Berta Carla " * 20_000 + item, "1.2,3." * 40_000 + "5 " + item, "Anna Berta Carla " * 20_000]  # lists made up for the test
    assert set(leaks_of(spark, [item], texts)) == {(0, 0), (1, 0)}


def test_leaks_with_added_and_dropped_words(spark):
    item = "how many of the old bridges in Paris were built before the river was moved and who paid for Paris then"  # 21 words
    w = item.split()
    texts = ["so " + " ".join(w[:i] + ["really"] + w[i:]) + " ok" for i in range(1, len(w))]
    texts += [" ".join(w[:i] + w[i + 1:]) for i in range(len(w))]
    texts += [item.replace("Paris", "New York"), "a b " + item.replace("Paris", "Rio de", 1), " ".join(w[::-1]), " ".join(w[:12])]
    found = leaks_of(spark, [item], texts)
    n = len(w)
    assert set(found) == {(i, 0) for i in range(2 * n + 1)}
    assert found[2 * n - 1, 0] == (1.0, 1) and found[0, 0] == (round(1 - 1 / n, 3), 0)


def test_leaks_of_short_items_and_scattered_changes(spark):
    plain = "we saw nine grey herons stand by that cold lake until some boat came too near"  # 16 words
    items = [plain, "why do cats purr loudly", "is water wet", "Paris", "name the largest moon of Saturn"]
    w = plain.split()
    changed = [[("x%d" % i if i in hit else v) for i, v in enumerate(w)] for hit in combinations(range(16), 3)][::9]
    texts = ["p " * (i % 5) + " ".join(c) for i, c in enumerate(changed)]
    k = len(texts)
    texts += ["a " * i + "why do cats purr loudly" for i in range(5)] + ["so is water wet or not", "in Paris", "in London", "is water dry"]
    texts += ["a b name the largest moon of Jupiter"]
    found = leaks_of(spark, items, texts)
    assert set(found) == {(i, 0) for i in range(k)} | {(k + i, 1) for i in range(5)} | {(k + 5, 2), (k + 6, 3), (k + 9, 4)}


def test_urls(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Sub.Example.com/en/x?q"), (2, "http://other.org/bad/?a=1"), (3, None), (4, "no scheme"), (5, "https://example.com"), (5, "https://example.com")], "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block")], "host string, path string, verdict string")
    blocked = spark.createDataFrame([("other.org/bad",)], "url string")
    got = sorted(map(tuple, judge_urls(pages, "page_id", "url", rules, blocked).collect()))
    assert got == [
        (1, "a.sub.example.com", "/en/x", "example.com/en/", "block"), (2, "other.org", "/bad/", None, "block"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "example.com", "", None, "allow"), (5, "example.com", "", None, "allow"),
    ]


def test_pages_are_blocked_for_what_they_show(spark, scratch):
    page = lambda text: f"<html><script>x('###')</script><body><p>{text}</p></body></html>"
    clean = page("the birds of the lake were seen by all who came to walk near the water in that long summer of rain")
    rows = [  # made-up pages
        (1, "http://alphabets.org/a", clean), (2, "http://oil-spills.org/b", clean), (3, "http://fine.org/c", page("buy### now&amp;&amp;&amp; this " * 20)),
        (4, "https://www.fine.org/c/?ref=x", clean), (5, "http://fine.org/d", clean), (6, "http://nice.org/", page("win " * 30 + "a prize")),
        (7, "http://none.org/", None), (8, None, clean),
        (9, "http://table.org/", page(" | ".join(f"cell{i}" for i in range(40)))),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert {r["page_id"] for r in judged_pages(spark, scratch).collect() if r["verdict"] == "block"} == {3, 4, 6}


def test_nearest_vectors(spark):
    x = np.random.default_rng(4).normal(size=(300, 20))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (920, [0.0] * 20), (940, [float("nan")] * 20), (960, [])]
    found = nearest(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", F.col("id") % 20 == 0, k=5).collect()
    assert len(found) == 15 * 5
    for q in range(0, 300, 20):
        near = [i for i in np.argsort(-(x @ x[q])) if i != q][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == near


def test_learned_scores_handle_odd_rows(spark, docs, none, texts):
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")).withColumn("good", F.col("doc_id") % 2)
    languages = {r["doc_id"]: r for r in identify(labelled, train_filters(labelled, "text", "lang"), "text", ["doc_id"]).collect()}
    assert [languages[i]["lang_pred"] for i in (37, 38, 39)] == ["und"] * 3 and languages[40]["lang_pred"] in ("aa", "bb")
    scored = score_quality(labelled, train_quality(labelled, "doc_id", "text", "good"), "text", ["doc_id"]).collect()
    assert len(scored) == len(texts) and all(0 <= r["score"] <= 1 for r in scored)
    likely = {r["doc_id"]: r for r in score_texts(labelled, "text", F.lit(True), ["doc_id"]).collect()}
    assert len(likely) == len(texts) and likely[37]["n_tokens"] == 1 and likely[37]["score"] < 0
    for table in (none.withColumn("lang", F.lit("aa")).withColumn("good", F.lit(1)),):
        assert identify(table, train_filters(table, "text", "lang"), "text", ["doc_id"]).count() == 0
        assert score_quality(table, train_quality(table, "doc_id", "text", "good"), "text", ["doc_id"]).count() == 0
        assert score_texts(table, "text", F.lit(True), ["doc_id"]).count() == 0
