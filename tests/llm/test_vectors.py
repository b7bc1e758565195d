"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradejot.llm import sorted_lists
from tradejot.llm.one_bit_search import nearest
from tradejot.llm.sorted_lists import top_products


def _best(scores, ids, own):
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:5]
    return [(own, k + 1, int(ids[i])) for k, i in enumerate(order)]


@pytest.mark.parametrize("size", [3, 40])
def test_finds_the_best(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(900, size))
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2001, [0.0] * size, 1), (2002, [float("nan")] * size, 1), (2003, [None] * size, 1), (2004, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int").repartition(5)
    ids, asked = np.arange(900), range(0, 900, 50)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {x for q in asked for x in _best(np.round(unit @ unit[q], 12), ids, q)}
    got = {(r.query_id, r.rank, r.vec_id) for r in nearest(table, F.col("vec_id") % 50 == 0).collect()}
    assert len(got & want) >= 0.9 * len(want)

    whole = np.floor(256 * np.vstack((vectors, np.zeros((1, size))))).astype(np.int64)
    ids = np.append(ids, 2001)
    want = {x for q in asked for x in _best(whole @ whole[q], ids, q)}
    got = {(r.query_id, r.rank, r.vec_id) for r in top_products(table, F.col("vec_id").isin(*asked)).collect()}
    assert got == want


def test_repeated_query_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    repeated = spark.createDataFrame([rows[0]] * 3 + rows, once.schema).repartition(4)
    other = spark.createDataFrame([(0, [-x for x in rows[0][1]])], once.schema)
    for search in (nearest, top_products):
        want = sorted(search(once, F.col("vec_id") == 0).collect())
        assert len(want) == 5 and sorted(search(repeated, F.col("vec_id") == 0).collect()) == want
        both = search(repeated.union(other), F.col("vec_id") == 0).collect()
        assert len(both) == 10 and set(want) <= set(both)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (50, [2.0, 1.0])], "vec_id long, embedding array<double>")
    for search in (nearest, top_products):
        assert search(table, F.col("vec_id") % 50 == 0).count() == 2
        assert search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_queries_read_sorted_lists_together_and_stop_early(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    whole, ids, asked = np.floor(256 * vectors), np.arange(4000), np.arange(0, 4000, 50)
    exact, unread, bounds = whole[asked] @ whole.T, [], sorted_lists._bounds

    def watched(queries, rows, lists, left):
        low, high = bounds(queries, rows, lists, left)
        if len(queries) == len(asked):
            assert (low <= exact + 1).all() and (exact <= high + 1).all()
        unread.append(left)
        return low, high

    monkeypatch.setattr(sorted_lists, "_bounds", watched)
    least = np.full(len(asked), -np.inf)
    query, at, score = sorted_lists._search(vectors[asked], asked, vectors, ids, least, k=5, scale=256.0)
    assert len(unread) <= 3 and min(unread) > 0
    assert len(query) < exact.size / 30
    assert (score == exact[query, at]).all()
    for i, own in enumerate(asked):
        best = sorted(zip(-score[query == i], at[query == i]))[:5]
        assert [(own, k + 1, int(row)) for k, (_, row) in enumerate(best)] == _best(exact[i], ids, own)
