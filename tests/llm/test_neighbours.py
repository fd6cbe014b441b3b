"""Nearest vectors against a search of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tsscope.llm.neighbours import nearest

SCHEMA = "id long, v array<float>, part int, size string, q long"  # extra columns with names the operator uses


def searched(spark, ids, x, **how):
    rows = [(int(i), v.tolist(), 1, "a", None) for i, v in zip(ids, x)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), "id", "v", F.col("id") % 20 == 0, k=10, **how).collect()
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}


def all_pairs(ids, x, k=10):
    x = x.astype(np.float32).astype(float)
    expected = {}
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        near = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != ids[q]][:k]
        expected |= {(ids[q], rank): (ids[i], scores[i]) for rank, i in enumerate(near, 1)}
    return expected


@pytest.mark.parametrize("spread", [0, 1])
def test_index_finds_nine_tenths_of_the_nearest(spark, spread):
    rng = np.random.default_rng(spread)
    x = rng.normal(size=(4000, 32))
    x *= np.exp(spread * rng.normal(size=(4000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    x += 0.05  # a common direction
    ids = np.arange(4000)
    found, expected = searched(spark, ids, x, enough=0), all_pairs(ids, x)
    assert found.keys() == expected.keys()
    pairs = lambda result: {(q, v) for (q, _), (v, _) in result.items()}
    assert len(pairs(found) & pairs(expected)) >= 0.9 * len(expected)


@pytest.mark.parametrize("enough", [0, 2000])
def test_ties_and_queries_far_from_everything(spark, enough):
    """Copies of one vector score alike, and a query gets all its results even if everything lies opposite to it."""
    x = np.concatenate([np.tile([[1.0, 0, 0, 0]], (30, 1)), [[-1.0, 0, 0, 0]]])
    ids = np.append(np.arange(1, 31), 100)
    found, expected = searched(spark, ids, x, enough=enough), all_pairs(ids, x)
    assert found == expected


def test_few_or_no_vectors(spark):
    assert searched(spark, np.array([0, 1]), np.eye(2), enough=0) == {(0, 1): (1, 0.0)}
    assert searched(spark, np.array([0]), np.eye(1)) == {}
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest(empty, "id", "v", F.col("id") % 20 == 0).collect() == []
