"""Readers for the stored Parquet tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Each read uses the declared schema, so column pruning and predicate pushdown
reach the Parquet scan and a drifted file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradejot.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
