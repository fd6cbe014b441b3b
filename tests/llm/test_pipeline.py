"""The corpus pipeline on documents made up for the test, odd rows and clashing columns included."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tsscope.plans.workspace import job_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row int, _key string, _text string, score double, lang_pred string, doc int"
WORDS = {"en": "the small river runs behind old houses where many people walk every quiet morning and talk about their long days".split(),
         "de": "der kleine Fluss liegt hinter alten Mauern wo viele Leute jeden ruhigen Morgen gehen und von langen Tagen reden".split()}


def made_up(i, lang, n=60):
    words = WORDS[lang]
    return " ".join(words[(i * 7 + k * (i % 5 + 2) + k * k % (i + 3)) % len(words)] for k in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    item = "Which of the four wooden bridges over the northern canal was built first by the old guild of masons"
    texts = [(made_up(i, lang), lang) for i in range(40) for lang in ("en", "de")]
    texts += [(texts[0][0], "en")] * 3 + [(texts[5][0] + " Write to anna@example.org or +49 30 1234567.", "de")]
    texts += [(made_up(3, "en") + " " + item + " " + made_up(4, "en"), "en"), (None, "en"), ("", None), ("12 34", "en"), (made_up(9, "en", 200_000), "en")]
    rows = [(i, t, lang, None, len(t or ""), 7, "key", "other text", 0.5, "xx", 1) for i, (t, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), item


def test_stages_keep_clashing_columns(spark, documents):
    docs, item = documents
    base = job_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, base)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        docs.write.parquet(f"{base}/{n}")
        docs = spark.read.parquet(f"{base}/{n}")
    rows = docs.collect()
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    same = [c for c in docs.columns if c not in ("text", "n_chars")]
    assert all([r[c] for c in same] == [before[r["doc_id"]][c] for c in same] for r in rows)
    kept = {r["doc_id"]: r["text"] for r in rows}
    assert len(kept) == len(rows) and not kept.keys() & {84, 85, 86, 87}  # the leak, no text, no letters
    assert len(kept.keys() & {0, 80, 81, 82}) == 1
    assert "[email]" in kept[83] and "anna@" not in kept[83] and "[phone]" in kept[83]
    packed = corpus_pipeline.packed(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == len(kept)


def test_long_lists_of_names_pass_the_benchmark_stage(spark, documents):
    docs, item = documents
    base = job_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    names = docs.limit(1).withColumn("text", F.repeat(F.lit("Anna Berta Carla "), 20_000))  # made up for the test
    assert corpus_pipeline.without_benchmark(spark, names, base).count() == 1


def test_no_documents(spark, documents):
    docs = documents[0].limit(0)
    base = job_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, "any item")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
    assert docs.count() == 0
