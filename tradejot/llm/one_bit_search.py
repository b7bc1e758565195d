"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector is kept as the signs of its rotated components, packed into bits, and
one correction scalar: the cosine between the vector and its code. From both
follows an estimate of the cosine with any query, and a bound of its error that
holds with high probability because the rotation is random. Only vectors whose
upper bound reaches the best lower bounds are compared exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradejot.llm.vector_blocks import best_matches, usable


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits and correction scalars of vectors of length 1."""
    turned = vectors @ rotated
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def estimate(
    queries: np.ndarray, codes: np.ndarray, scalars: np.ndarray, rotated: np.ndarray, width: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of queries (rows) with coded vectors (columns), and the bound of their error."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    inner = (queries @ rotated / np.sqrt(size)).astype(np.float32) @ signs.T
    error = width * np.sqrt(np.maximum(1 - scalars**2, 0) / max(size - 1, 1)) / scalars
    return inner / scalars, error


def _search(queries, query_ids, vectors, ids, least, *, k: int, width: float, seed: int):
    rotated = rotation(queries.shape[1], seed)
    lengths, norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    codes, scalars = encode(vectors / lengths[:, None], rotated)
    about, error = estimate(queries / norms[:, None], codes, scalars, rotated, width)
    sure = about - error
    sure[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        least = np.maximum(least, np.partition(sure, -k, axis=1)[:, -k])
    near = about + error >= least[:, None]
    near &= query_ids[:, None] != ids
    query, at = np.nonzero(near)
    score = np.empty(len(query))
    for i in range(0, len(query), 1 << 16):
        a, b = query[i : i + (1 << 16)], at[i : i + (1 << 16)]
        score[i : i + (1 << 16)] = np.einsum("ij,ij->i", queries[a], vectors[b]) / (norms[a] * lengths[b])
    return query, at, score


def nearest(
    vectors: DataFrame,
    is_query,
    k: int = 5,
    width: float = 1.5,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of largest cosine to each query: ``(query_id, rank, vec_id, score)``.

    ``score`` is the exact cosine. A neighbour can be missed only where an
    estimate errs by more than ``width`` standard errors. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows
    without an id; repeated vectors are all candidates, ties go to smaller ids.
    """
    nonzero = F.exists(F.col(vector_col), lambda x: x != 0)
    vectors = vectors.filter(usable(F.col(vector_col))).filter(nonzero)
    search = partial(_search, k=k, width=width, seed=seed)
    return best_matches(vectors, is_query, search, k, "double", id_col, vector_col)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
