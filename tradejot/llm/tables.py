"""Intermediate tables that cut long plans, and connected components over them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradejot.session import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later steps then start from a table that outlives a lost executor, and the
    shuffle files of the steps before it are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a large table that is only needed inside the ``with`` block; its files are removed after it."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges(a, b)`` with the smallest vertex it reaches.

    Returns ``(id, component)`` for vertices that have an edge. Each pass
    points neighbours at the smallest neighbour, first the larger ones and then
    the smaller ones, until every vertex points straight at its component's
    smallest member. The number of passes grows with the logarithm of the
    longest path; every pass is two hash joins over the remaining edges.
    """
    edges = stored(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    summary = (F.count("a"), F.bit_xor(F.xxhash64("a", "b")))
    mark = edges.agg(*summary).first()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        edges = stored(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(*summary).first()
        if now == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        mark = now
