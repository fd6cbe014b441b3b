"""Equal texts against a brute-force grouping, odd rows included."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tsscope.llm.exact_duplicates import exact_duplicates
from tsscope.llm.jobs import EXACT_DUPLICATES_SQL, exact_duplicate_documents

SCHEMA = "doc_id long, text string, chars int, content string, row int"  # extra columns with names the operator uses


def grouped(rows):
    """Rows by their text with single spaces, smallest id first."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    return groups


@pytest.fixture(scope="module")
def rows():
    long = "very long text " * 300_000
    texts = ["same", "same ", "a  b", "a\t\nb", "a b", "a b", None, "", " ", "\r\n", long + "x", long + "y", long + "x"]
    texts += ["k" * 256 + end for end in "aabbc"]  # alike in length and beginning
    texts += [f"text {i % 7}" for i in range(300)] + ["hot"] * 500
    return [(1000 - i, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "z", 2) for r in rows], SCHEMA).repartition(5)
    found = exact_duplicates(docs, "doc_id", "text", ["doc_id", "content"])
    assert found.columns == ["doc_id", "content", "keep_id", "group_size", "kept"]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()}
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in grouped(rows).values() for i in ids}
    assert got == expected


def test_one_of_repeated_and_missing_ids_stays(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(docs, "doc_id", "text", ["text"])
    by_text = found.groupBy("text").agg(F.min("keep_id"), F.max("group_size"), F.count_if("kept")).collect()
    assert sorted(map(tuple, by_text)) == [("a", 5, 3, 1), ("b", None, 2, 1)]


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA), "doc_id", "text", ["doc_id"]).count() == 0


def test_documents_equal_sql(spark, odd):
    found = {tuple(r) for r in exact_duplicate_documents(spark, odd).collect()}
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd}/documents.parquet')")
    assert found == set(db.execute(EXACT_DUPLICATES_SQL).fetchall())
