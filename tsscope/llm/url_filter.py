"""URL filtering by host and path rules and by a list of blocked URLs.

Both lookups work the same way: the listed keys go into a blocked Bloom filter
sized by the list, each URL's keys are tested against it inside the scan, and only
possible hits take part in an exact join with the list, which removes the
filter's false positives.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most blocks of 64 bits in a filter (16 MB), so that every task can hold it.
MOST_BLOCKS = 1 << 21
#: Listed keys per block: up to 4 let 1 in 300 other keys through, 16 every sixth.
KEYS_PER_BLOCK, MOST_KEYS_PER_BLOCK = 4, 16
_BITS_PER_KEY = 4
#: A page is junk if more than this share of its words is noise; common words of a language make up less than a tenth.
NOISE_SHARE = 0.3
#: Pages with fewer words say too little.
LEAST_WORDS = 20


def url_host(url: Column) -> Column:
    """The lower-case host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and path without page suffix or closing slash; scheme, query and fragment go."""
    path = F.regexp_replace(url_path(url), r"(/|/?index\.html?|\.html?)$", "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.|:[0-9]*$", ""), path)


def junk_page(html: Column) -> Column:
    """Whether most of what a page shows is noise: words stuck to runs of symbols, or one word over and over."""
    shown = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    shown = F.lower(F.regexp_replace(shown, "&[a-zA-Z]+;|&#[0-9]+;", "&"))
    words = F.filter(F.split(shown, r"\s+"), lambda w: w.rlike(r"[\p{L}\p{N}]"))  # without the bars of tables

    def noisy(w: Column) -> Column:
        n = F.size(w)
        symbols = n - F.size(F.filter(w, lambda x: ~x.rlike(r"[^\p{L}\p{N}]{3}")))
        # a word with more than its share of the sorted words stands at one of these places
        in_order = F.sort_array(w)
        repeats = F.greatest(*[n - F.size(F.array_remove(w, F.get(in_order, F.floor(n * q / 4).cast("int")))) for q in (1, 2, 3)])
        return (n >= LEAST_WORDS) & (F.greatest(symbols, repeats) > n * NOISE_SHARE)

    return F.coalesce(F.transform(F.array(words), noisy)[0], F.lit(False))


def _mask(key_hash: Column) -> Column:
    """The bits of a key within its block."""
    bits = [F.expr("shiftleft(1L, cast(pmod(shiftright(_h, {}), 64) as int))".format(6 * i)) for i in range(_BITS_PER_KEY)]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask.bitwiseOR(b)
    return mask


def _hashed(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """Adds the key's block and mask; the block uses bits that the mask does not."""
    return (
        keys.withColumn("_h", F.xxhash64(key))
        .withColumn("_block", F.expr(f"cast(pmod(shiftright(_h, 32), {blocks}) as int)"))
        .withColumn("_mask", _mask(F.col("_h"))).drop("_h")
    )


def possible_hits(rows: DataFrame, key: str, listed: DataFrame, listed_key: str) -> DataFrame:
    """The rows whose ``key`` may be listed: all that are, and few others.

    The filter grows with the list up to ``MOST_BLOCKS`` small rows, so it can
    always be broadcast.  A list too long for it is left to the join that follows.
    """
    keys = listed.count()
    if keys > MOST_BLOCKS * MOST_KEYS_PER_BLOCK:
        return rows
    size = min(MOST_BLOCKS, 1 << (keys // KEYS_PER_BLOCK).bit_length())
    blocks = _hashed(listed.select(F.col(listed_key).alias("_key")), "_key", size).groupBy("_block").agg(
        F.bit_or("_mask").alias("_filter")
    )
    tested = _hashed(rows, key, size).join(F.broadcast(blocks), "_block")
    return tested.where("_mask & _filter = _mask").drop("_block", "_mask", "_filter")


def _rule_keys(host: str, path: str, lengths: list[int]) -> Column:
    """Every ``host suffix + path prefix`` that a rule for this URL could have."""
    suffixes = F.transform(F.array(F.split(F.col(host), r"\.")), lambda labels: F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    ))[0]
    cuts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length(path))
    both = F.transform(suffixes, lambda s: F.transform(cuts, lambda n: F.concat(s, F.substr(F.col(path), F.lit(1), n))))
    return F.flatten(both)


def judge_urls(pages: DataFrame, page_id: str, url: str, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and
    all subdomains if the URL's path starts with the rule's, and the longest
    fitting rule decides.  Elsewhere a URL is blocked if its canonical form is
    in ``blocked (url)``.  A null URL, or one without ``://``, has an empty host
    and path, fits no rule and is allowed.  Repeated pages each get a row.
    """
    listed = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("cut"), "verdict").distinct()
    lengths = sorted(r["cut"] for r in listed.select("cut").distinct().collect())  # at most one per URL length
    parts = pages.select(
        F.monotonically_increasing_id().alias("_row"), F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"), canonical_url(F.col(url)).alias("_url"),
    )
    keys = parts.select("_row", "host", "path", F.explode(_rule_keys("host", "path", lengths)).alias("rule"))
    fitting = possible_hits(keys.select("_row", "rule"), "rule", listed, "rule").join(listed, "rule")
    rule = fitting.groupBy("_row").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("_rule"))
    in_list = possible_hits(parts.where("_url != ''").select("_row", "_url"), "_url", blocked, "url").join(
        blocked.select(F.col("url").alias("_url")).distinct(), "_url", "left_semi"
    )
    found = rule.select("_row", "_rule", F.lit(False).alias("_in")).unionByName(
        in_list.select("_row", F.lit(None).cast(rule.schema["_rule"].dataType).alias("_rule"), F.lit(True).alias("_in"))
    ).groupBy("_row").agg(F.first("_rule", ignorenulls=True).alias("_rule"), F.max("_in").alias("_in"))
    other = F.when(F.col("_in"), "block").otherwise("allow")
    return parts.join(found, "_row", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", other).alias("verdict")
    )
