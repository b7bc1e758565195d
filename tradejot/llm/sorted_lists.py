"""Exact top-k inner products from sorted lists, without random access.

Each component of the vectors is a list sorted by value. A query reads all
lists from the end that suits its sign, a stretch at a time. What it has read
of a vector, and the values at which the lists stand, bound the vector's score
from below and above. Reading stops once the vectors outside a small set cannot
qualify; the scores of that set are then resolved.

All queries of a block read together: what is read by value is the same for all
that read a list from one end, so the bounds of a stretch are two matrix products.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradejot.llm.vector_blocks import best_matches, usable


def _bounds(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, unread: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible scores when all but the last ``unread`` places of each list are read.

    ``queries`` hold the positive components, which read downwards, then the negative ones, which read upwards.
    """
    down, up = lists[unread], lists[-1 - unread]
    # A component not read yet lies between the value at which its list stands and the list's last one.
    high = np.hstack([np.maximum(vectors, down), np.minimum(vectors, up)])
    low = np.hstack([np.where(vectors >= down, vectors, lists[0]), np.where(vectors <= up, vectors, lists[-1])])
    return queries @ low.T, queries @ high.T


def _candidates(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query with the rows that may be among its ``k`` best."""
    queries, vectors = queries.astype(np.float32), vectors.astype(np.float32)
    count, size = vectors.shape
    lists = np.sort(vectors, axis=0)
    signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    rounding = 8 * size * np.finfo(np.float32).eps * (np.abs(queries) @ np.abs(lists[[0, -1]]).max(0))
    asking, found = np.arange(len(queries)), []
    # A stretch costs the same however short it is, so the first one is long.
    for unread in (count // 4, count // 8, count // 16, 0):
        low, high = _bounds(signed[asking], vectors, lists, unread)
        enough = least[asking]
        if count > k:
            enough = np.maximum(enough, np.partition(low, -k, axis=1)[:, -k])
        near = ~(high < (enough - rounding[asking])[:, None])
        settled = (near.sum(1) <= max(count // 32, 8 * k)) | (unread == 0)
        query, row = np.nonzero(near[settled])
        found.append((asking[settled][query], row))
        asking = asking[~settled]
        if not len(asking):
            break
    query, row = map(np.concatenate, zip(*found, strict=True))
    return query, row


def _search(queries, query_ids, vectors, ids, least, *, k: int, scale: float):
    queries, vectors = np.floor(scale * queries), np.floor(scale * vectors)
    query, at = _candidates(queries, vectors, least, k + 1)
    other = query_ids[query] != ids[at]
    query, at = query[other], at[other]
    whole, asked = vectors.astype(np.int64), queries.astype(np.int64)
    score = np.empty(len(query), np.int64)
    for i in range(0, len(query), 1 << 16):
        part = slice(i, i + (1 << 16))
        score[part] = np.einsum("ij,ij->i", asked[query[part]], whole[at[part]])
    return query, at, score


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` highest inner products with each query: ``(query_id, rank, vec_id, score)``.

    Components count as ``floor(scale * x)``, so scores are whole numbers.
    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id; ties go to smaller ids.
    """
    search = partial(_search, k=k, scale=scale)
    return best_matches(vectors.filter(usable(F.col(vector_col))), is_query, search, k, "bigint", id_col, vector_col)


def top_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
