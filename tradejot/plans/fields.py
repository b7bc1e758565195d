"""Batch jobs that apply each journal field step to every fill of both venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradejot.operators import fields as fd
from tradejot.sources.tables import read_table


def _fills(spark: SparkSession, root: str) -> DataFrame:
    return fd.venue_fills(read_table(spark, root, "perp_executions"), read_table(spark, root, "spot_fills"))


def format_date_time(spark: SparkSession, root: str) -> DataFrame:
    return fd.format_date_time(_fills(spark, root))


def entry_date(spark: SparkSession, root: str) -> DataFrame:
    return fd.entry_date(_fills(spark, root))


def entry_price(spark: SparkSession, root: str) -> DataFrame:
    return fd.entry_price(_fills(spark, root))


def side_label(spark: SparkSession, root: str) -> DataFrame:
    return fd.side_labels(_fills(spark, root))


def state_key(spark: SparkSession, root: str) -> DataFrame:
    return fd.state_keys(_fills(spark, root))
