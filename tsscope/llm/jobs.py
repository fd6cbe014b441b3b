"""Ready-made text jobs ``(spark, base) -> DataFrame`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsscope.llm.decontaminate import find_leaks
from tsscope.llm.divergence import source_divergence
from tsscope.llm.exact_duplicates import exact_duplicates, one_space
from tsscope.llm.language_id import identify, train_filters
from tsscope.llm.language_model import score_texts
from tsscope.llm.neighbours import nearest
from tsscope.llm.packing import pack
from tsscope.llm.personal_data import KINDS, personal_spans
from tsscope.llm.quality import score_quality, train_quality
from tsscope.llm.repeats import remove_repeats
from tsscope.llm.simhash import near_duplicates
from tsscope.llm.texts import fold
from tsscope.llm.url_filter import canonical_url, judge_urls, junk_page
from tsscope.plans.workspace import job_dir, write_table
from tsscope.sources.tables import read_table

#: Rules by host and path: the longest that fits decides.
URL_RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    filters = train_filters(docs.where("not held_out"), "text", "lang")
    found = identify(docs, filters, "text", ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be crawled, by rules and by the canonical URLs that showed junk on any visit."""
    pages = read_table(spark, base, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    junk = pages.where(junk_page(F.col("html"))).select(canonical_url(F.col("url")).alias("url")).distinct()
    blocked = write_table(junk, job_dir(spark, "blocked-urls"))  # filter and join use it, the pages are read once
    return judge_urls(pages, "page_id", "url", rules, blocked)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of every document by SimHash over 3-word shingles, linked at 2 differing bits or fewer."""
    found = near_duplicates(read_table(spark, base, "documents"), "doc_id", "text", shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, values in it changed or not."""
    return find_leaks(read_table(spark, base, "documents"), "doc_id", "text", read_table(spark, base, "benchmark"), "item_id", "text")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts of the fixed formats, their digest, and all spans."""
    spans = personal_spans(read_table(spark, base, "documents"), "text", {"doc_id": F.col("doc_id")})
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", rank.alias("rank"), "end", "kind", "found_by"))
    docs = spans.groupBy("_row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("s"))
    formats = F.filter("s", lambda x: x["found_by"] == "format")
    count = lambda kind: F.size(F.filter(formats, lambda x: x["kind"] == kind)).cast("long")
    joined = lambda a: F.array_join(F.transform(a, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return docs.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(formats).cast("binary"), 256).alias("base_sha256"), joined(F.col("s")).alias("spans"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens: one row per piece of a document."""
    return pack(read_table(spark, base, "documents"), "doc_id", "text", with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, base, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability of good quality of every document, learned from a sample of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    net = train_quality(docs.where("not held_out").join(labels, "doc_id"), "doc_id", "text", "quality")
    found = score_quality(docs, net, "text", ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    docs = read_table(spark, base, "documents").withColumn("held_out", fold(F.col("doc_id"), 7) == 2)
    return score_texts(docs, "text", ~F.col("held_out"), ["doc_id", "held_out"])


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    found = remove_repeats(read_table(spark, base, "documents"), "text", ["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def source_divergences(spark: SparkSession, base: str) -> DataFrame:
    """Divergence of every pair of sources of a language, and each source's most peculiar terms."""
    return source_divergence(read_table(spark, base, "documents"), "text", "lang", "source")


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of equal texts of every document, with a digest of the text."""
    digest = F.sha2(one_space(F.col("text")).cast("binary"), 256).alias("text_sha256")
    found = exact_duplicates(read_table(spark, base, "documents"), "doc_id", "text", ["doc_id", digest])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The result of :func:`exact_duplicate_documents`.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
