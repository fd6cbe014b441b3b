"""URL rules and the filter of listed URLs against plain Python, on made-up URLs."""

import random

from pyspark.sql import functions as F

from tsscope.llm import url_filter
from tsscope.llm.url_filter import judge_urls, possible_hits

RULES = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/", "allow"), ("net", "/é/", "block"), ("net", "", "allow")]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, path[: min([path.index(c) for c in "?#" if c in path], default=len(path))]


def judged(url):
    host, path = parts(url)
    fitting = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
    return (host, path, best[0] + best[1], best[2]) if best else (host, path, None, "allow")


def test_rules_decide_as_in_plain_python(spark):
    rng = random.Random(3)
    pieces = ["a", "b", ".", ".", "com", "net", "/", "/x/", "/é/", "?", "#", "://", "COM", "É", "B.com", "\n", " "]
    urls = ["http://" * rng.randint(0, 1) + "".join(rng.choices(pieces, k=rng.randint(0, 7))) for _ in range(1500)]
    urls += [None, "", "http://a.b.com/x/" + "y" * 200_000, "http://a.b.com/x/", "http://a.b.com/x/"]
    pages = spark.createDataFrame([(i, u, "r", "k") for i, u in enumerate(urls)], "page_id long, url string, rule string, _key string")
    rules, none = spark.createDataFrame(RULES, "host string, path string, verdict string"), spark.createDataFrame([], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, "page_id", "url", rules, none).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), "page_id", "url", rules, none).collect() == []


def test_filter_grows_with_the_list(spark, monkeypatch):
    keys = spark.range(200_000).select(F.concat(F.lit("site"), "id").alias("url"))
    listed = keys.where("url < 'site5'")
    n = listed.count()
    passed = possible_hits(keys, "url", listed, "url")
    assert passed.where("url < 'site5'").count() == n
    assert passed.count() - n < 0.01 * (200_000 - n)
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", 16)  # a list too long for any filter is left to the join
    assert possible_hits(keys, "url", listed, "url").count() == 200_000
