"""Search a stated set of query vectors against all vectors, block by block.

Vectors travel as blocks: one row holds the ids and components of up to some
thousand vectors. Every block of queries goes to every lane, every block of
vectors to one, and both meet in a hash join by lane. A task keeps the best
answers of one block of queries at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUERIES = 1024  # in a block

#: (queries, query ids, block, block ids, least score that counts for each query) -> (query row, block row, score)
Search = Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Not null or empty, and every component a finite number."""
    wide = vector.cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(wide) > 0) & F.forall(wide, finite), F.lit(False))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            own = batch.filter(pa.array(sizes == size))
            data = own["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield pa.RecordBatch.from_pydict(
                {"size": [size], "ids": [own["id"].to_numpy().astype(np.int64).tobytes()], "data": [data.tobytes()]},
                schema=pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())]),
            )


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` best answers of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _answers(search: Search, k: int, kind: type):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, None

        def found() -> pa.RecordBatch:
            query, ids, score = held
            columns = {"query_block": np.full(len(query), block), "query": query, "query_id": query_ids[query], "vec_id": ids, "score": score}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for row in batch.to_pylist():
                if row["query_block"] != block:
                    if held is not None:
                        yield found()
                    block, held = row["query_block"], (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))
                    query_ids = np.frombuffer(row["query_ids"], np.int64)
                    queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
                ids = np.frombuffer(row["ids"], np.int64)
                least = np.full(len(query_ids), -np.inf)
                full = np.flatnonzero(np.bincount(held[0], minlength=len(query_ids)) == k)
                if len(full):
                    lowest = np.full(len(query_ids), np.inf)
                    np.minimum.at(lowest, held[0], held[2].astype(np.float64))
                    least[full] = lowest[full]
                query, at, score = search(queries, query_ids, np.frombuffer(row["data"]).reshape(len(ids), -1), ids, least)
                held = tuple(map(np.concatenate, zip(held, (query, ids[at], score.astype(kind)), strict=True)))
                own = _best(*held, k)
                held = tuple(x[own] for x in held)
        if held is not None:
            yield found()

    return rows


def best_matches(
    vectors: DataFrame, is_query: Column, search: Search, k: int, score_type: str, id_col: str, vector_col: str
) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` best answers of each query.

    ``search`` finds the answers within one block. Only vectors of equal length
    are compared; a query is never its own answer. A repeated query row is
    searched once; different vectors under one id are queries of their own.
    """
    spark = vectors.sparkSession
    lanes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    packed = "size int, ids binary, data binary"
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.filter("id is not null")
    queries = rows.filter("asks").drop("asks").distinct()
    count = -(-queries.count() // _QUERIES) or 1
    queries = (
        queries.repartition(count)
        .mapInArrow(_packed, packed)
        .withColumnsRenamed({"ids": "query_ids", "data": "queries"})
        .withColumn("query_block", F.xxhash64("query_ids", "queries"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    )
    blocks = rows.drop("asks").mapInArrow(_packed, packed).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    found = (
        blocks.join(queries.hint("shuffle_hash"), ["lane", "size"])
        .sortWithinPartitions("query_block")
        .mapInArrow(_answers(search, k, np.int64 if score_type == "bigint" else np.float64), f"query_block bigint, query bigint, query_id bigint, vec_id bigint, score {score_type}")
    )
    order = Window.partitionBy("query_block", "query").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
