"""Maintain the spot order rollup incrementally as fills land, late fills included.

Two streams work one after the other; Spark keeps the state of both.

1. By fill: the newest version, and every order the fill was ever part of, since
   a later poll may move it. A fill that lands is passed on to all of these.
2. By order: the versions of its fills. The orders that a trigger touches are
   rolled up again with the batch job's own code and logged as that trigger's
   version. An order left with no usable fill logs a row without a product.

The current rollup is, per order, the rows of its last version. Nothing is
dropped for being late, a trigger's work grows with what it touches, and a
retried trigger only repeats rows that count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.times import utc_date_of_ts
from tradejot.operators.ranking import latest_per_key
from tradejot.operators.spot import ORDER_COLUMNS, parsed_spot_fills, rollup_spot_orders
from tradejot.schemas import AMOUNT, PRICE

ORDER = ["account_id", "order_id"]
_KEYS = [T.StructField("account_id", T.LongType()), T.StructField("order_id", T.StringType())]
_VALUES = [
    T.StructField("product_id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("price", PRICE),
    T.StructField("size", AMOUNT),
    T.StructField("commission", AMOUNT),
    T.StructField("fill_ts", T.TimestampType()),
]
_VERSION = [T.StructField("entry_id", T.StringType()), T.StructField("poll_ts", T.TimestampType()), T.StructField("counts", T.BooleanType())]
FILL_VERSIONS = T.StructType([*_KEYS, *_VERSION, *_VALUES])
ORDER_LOG = T.StructType([
    *_KEYS, *_VALUES[:3],
    *(T.StructField(c, T.DoubleType()) for c in ("price", "size", "commission")),
    T.StructField("first_ts", T.TimestampType()),
    T.StructField("version", T.LongType()),
])


def fill_versions(fills: DataFrame) -> DataFrame:
    """Streaming: each landed fill's newest version, for every order that it was ever part of.

    ``counts`` tells whether the fill is usable and belongs to that order now.
    """
    typed = parsed_spot_fills(fills).withColumn("trade_date", utc_date_of_ts(F.col("fill_ts")))
    values = [f.name for f in _VALUES]
    newest = F.max(F.struct("poll_ts", *ORDER, *values, "failed_column"))
    landed = typed.groupBy("entry_id").agg(newest.alias("new"), F.collect_set(F.struct(*ORDER)).alias("orders"))
    passed = landed.select("entry_id", "new", F.explode("orders").alias("to"))
    here = F.struct("new.account_id", "new.order_id").eqNullSafe(F.col("to"))
    usable = F.col("new.failed_column").isNull() & F.col("new.side").isNotNull()
    return passed.select("to.*", "entry_id", "new.poll_ts", (here & usable).alias("counts"), *(f"new.{c}" for c in values))


def fills_by_order(versions: DataFrame) -> DataFrame:
    """Streaming: all fill versions of the orders that a trigger touches."""
    return versions.groupBy(*ORDER).agg(F.collect_set(F.struct(*(c for c in FILL_VERSIONS.names if c not in ORDER))).alias("fills"))


def rolled_up(orders: DataFrame, version: int) -> DataFrame:
    """The rollup of the touched orders, in the columns of ``ORDER_LOG``."""
    newest = latest_per_key(orders.select(*ORDER, F.explode("fills").alias("fill")), [*ORDER, "fill.entry_id"], [F.col("fill.poll_ts").desc()])
    rows = rollup_spot_orders(newest.filter("fill.counts").select(*ORDER, "fill.*"))
    empty = orders.select(*ORDER).join(rows.select(*(F.col(c).alias(f"_{c}") for c in ORDER)), _same_order(), "left_anti")
    log = rows.unionByName(empty, allowMissingColumns=True).withColumn("version", F.lit(version))
    return log.select(*(F.col(f.name).cast(f.dataType) for f in ORDER_LOG))


def _same_order() -> F.Column:
    return F.col("account_id").eqNullSafe(F.col("_account_id")) & F.col("order_id").eqNullSafe(F.col("_order_id"))


def current_orders(log: DataFrame) -> DataFrame:
    """The rollup as of the log: each order's rows of its last version."""
    newest = F.max("version").over(Window.partitionBy(*ORDER))
    current = log.withColumn("_newest", newest).filter("version = _newest and product_id is not null")
    return current.select(*ORDER_COLUMNS).distinct()
