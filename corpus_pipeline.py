"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept.  All but the last return the
columns of the documents table; every stage's result is written before the next
one starts, so a failed stage can be run again from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsscope.llm.decontaminate import find_leaks
from tsscope.llm.language_id import UNDETERMINED, identify, train_filters
from tsscope.llm.packing import pack
from tsscope.llm.personal_data import redact
from tsscope.llm.simhash import near_duplicates
from tsscope.plans.workspace import job_dir, write_table
from tsscope.sources.tables import read_table

#: A text is in a known language if at least this share of its letter sequences occurs there.
LEAST_LANGUAGE_SCORE = 0.2


def _whole(docs: DataFrame) -> DataFrame:
    """Whole rows as ``doc`` beside their text and a number of their own.

    So no column of the documents meets those of an operator, and repeated or
    missing ids do no harm.
    """
    return docs.select(F.struct("*").alias("doc"), "text", F.monotonically_increasing_id().alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps documents in a language that the corpus labels; those without letters or in none of them go."""
    found = identify(_whole(docs), train_filters(docs, "text", "lang"), "text", ["doc"])
    keep = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(keep).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    rows = _whole(docs)
    groups = near_duplicates(rows, "_row", "text", shingle=3, max_bits=2)
    surplus = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(surplus, "_row", "left_anti").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = _whole(docs)
    leaks = find_leaks(rows, "_row", "text", read_table(spark, base, "benchmark"), "item_id", "text")
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and keeps ``n_chars`` in step."""
    clean = redact(_whole(docs).drop("_row"), "text")
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(doc.alias("doc")).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids."""
    return pack(docs, "doc_id", "text")


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents under ``base``; returns the packed sequences."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base), job_dir(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
