"""Derivatives orders and opening trades.

Inverse fills of one order share ``cross_seq``; an order is the group
(account_id, symbol, cross_seq, side) of its ``Trade`` fills. Its price is
weighted by value, not quantity: sum(price * value) / sum(value). An inverse
order opens a position only if its closed size sums to exactly 0, so a single
closing fill removes the whole order. usdt_perp fills are never rolled up: each
``Trade`` fill with closed size 0 is an opening trade on its own.

Opening trades of both types share one shape. ``entry_time`` is when the trade
started (an inverse order's oldest fill); ``rank_time`` is what "latest" is
judged by (its newest fill); ``tie`` breaks equal times (cross_seq or exec_id).

The rollup computes sums, times and the weighted price in one aggregation, so
the fills are shuffled once; the closed-size test is a filter after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.numbers import ratio, round_half_up
from tradejot.operators.fills import supported_fills
from tradejot.operators.ranking import latest_per_key

ORDER_KEY = ["account_id", "symbol", "cross_seq", "side"]
TRADE_KEY = ["account_id", "contract_type", "symbol"]


def inverse_trade_fills_condition(*exec_types: str) -> F.Column:
    return (
        (F.col("contract_type") == "inverse")
        & F.col("exec_type").isin(*(exec_types or ("Trade",)))
        & F.col("side").isNotNull()
        & F.col("cross_seq").isNotNull()
    )


def inverse_trade_fills(fills: DataFrame, exec_type: str = "Trade") -> DataFrame:
    """Inverse fills of one execution type that can belong to an order."""
    return fills.filter(inverse_trade_fills_condition(exec_type))


def order_rollup(fills: DataFrame, exec_type: str = "Trade") -> DataFrame:
    """One row per inverse order: exact decimal sums, times and weighted price parts."""
    return _rolled_up(inverse_trade_fills(fills, exec_type), ORDER_KEY)


def _rolled_up(fills: DataFrame, key: list[str]) -> DataFrame:
    return fills.groupBy(*key).agg(
        F.sum("closed_size").alias("_closed"),
        F.sum("exec_fee").alias("_fee"),
        F.sum("exec_qty").alias("_qty"),
        F.sum("exec_value").alias("_value"),
        F.sum(F.col("exec_price") * F.col("exec_value")).alias("_pv"),
        F.min("fill_time").alias("exec_time"),
        F.max("fill_time").alias("last_time"),
    ).withColumn("_price", ratio(F.col("_pv"), F.col("_value")))


def _as_double(c: str) -> F.Column:
    return F.col(c).cast(T.DoubleType())


def inverse_orders(executions: DataFrame, exec_type: str = "Trade") -> DataFrame:
    r = order_rollup(supported_fills(executions), exec_type)
    return r.select(
        *ORDER_KEY,
        _as_double("_closed").alias("closed_size"),
        _as_double("_fee").alias("exec_fee"),
        _as_double("_qty").alias("exec_qty"),
        _as_double("_value").alias("exec_value"),
        "exec_time",
        "last_time",
    )


def weighted_exec_price(executions: DataFrame) -> DataFrame:
    r = order_rollup(supported_fills(executions))
    return r.select(*ORDER_KEY, F.col("_price").alias("exec_price"))


def orders_with_price(executions: DataFrame, exec_type: str = "Trade") -> DataFrame:
    return _priced(order_rollup(supported_fills(executions), exec_type), ORDER_KEY)


def _priced(rollup: DataFrame, key: list[str]) -> DataFrame:
    return rollup.select(
        *key,
        _as_double("_closed").alias("closed_size"),
        _as_double("_fee").alias("exec_fee"),
        _as_double("_qty").alias("exec_qty"),
        _as_double("_value").alias("exec_value"),
        "exec_time",
        round_half_up(F.col("_price"), 5).alias("exec_price"),
    )


def orders_by_exec_type(executions: DataFrame, exec_types: list[str]) -> DataFrame:
    """Inverse orders of the given execution types, each type rolled up on its own."""
    fills = supported_fills(executions).filter(inverse_trade_fills_condition(*exec_types))
    key = ["account_id", "exec_type", "symbol", "cross_seq", "side"]
    return _priced(_rolled_up(fills, key), key)


def opening_orders_of(fills: DataFrame) -> DataFrame:
    """Inverse orders whose closed size sums to exactly 0 (a HAVING filter)."""
    return order_rollup(fills).filter(F.col("_closed") == 0)


def opening_orders(executions: DataFrame) -> DataFrame:
    r = opening_orders_of(supported_fills(executions))
    return r.select(
        *ORDER_KEY,
        round_half_up(F.col("_price"), 5).alias("exec_price"),
        "exec_time",
        "last_time",
        _as_double("_qty").alias("exec_qty"),
    )


def linear_opening_fills_of(fills: DataFrame) -> DataFrame:
    return fills.filter(
        (F.col("contract_type") == "usdt_perp")
        & (F.col("exec_type") == "Trade")
        & (F.col("closed_size") == 0)
    )


def linear_opening_fills(executions: DataFrame) -> DataFrame:
    f = linear_opening_fills_of(supported_fills(executions))
    return f.select(
        "exec_id", "account_id", "symbol", "side", "exec_price", "exec_qty", "fill_time"
    )


def opening_trades_of(fills: DataFrame) -> DataFrame:
    """Opening trades of both contract types in one shape, from one aggregation.

    Inverse Trade fills group into orders by cross_seq; each usdt_perp opening
    fill is a group of its own (keyed by exec_id). Doing both in one
    aggregation reads and de-duplicates the fills once for both types.
    """
    ct = F.col("contract_type")
    inverse = inverse_trade_fills_condition()
    linear = (ct == "usdt_perp") & (F.col("exec_type") == "Trade") & (F.col("closed_size") == 0)
    tie = F.when(ct == "inverse", F.col("cross_seq")).otherwise(F.col("exec_id"))
    groups = (
        fills.filter(inverse | linear)
        .withColumn("tie", tie)
        .groupBy("account_id", "contract_type", "symbol", "tie", "side")
        .agg(
            F.sum("closed_size").alias("_closed"),
            F.sum(F.col("exec_price") * F.col("exec_value")).alias("_pv"),
            F.sum("exec_value").alias("_value"),
            F.max("exec_price").alias("_own"),
            F.min("fill_time").alias("entry_time"),
            F.max("fill_time").alias("rank_time"),
        )
        .filter((ct != "inverse") | (F.col("_closed") == 0))
    )
    price = F.when(ct == "inverse", ratio(F.col("_pv"), F.col("_value"))).otherwise(F.col("_own"))
    return groups.select(
        "account_id", "contract_type", "symbol", "side",
        round_half_up(price, 5).alias("exec_price"),
        "entry_time", "rank_time", "tie",
    )


def contract_union(executions: DataFrame) -> DataFrame:
    return opening_trades_of(supported_fills(executions))


def latest_order() -> list[F.Column]:
    """Newest first: rank time, then tie, then side 'Buy' before others."""
    return [
        F.col("rank_time").desc_nulls_last(),
        F.col("tie").desc_nulls_last(),
        F.when(F.col("side") == "Buy", 0).otherwise(1),
        F.col("side").asc_nulls_last(),
    ]


def latest_opening_trade_of(trades: DataFrame) -> DataFrame:
    """Newest opening trade per (account_id, contract_type, symbol)."""
    return latest_per_key(trades, TRADE_KEY, latest_order())


def latest_opening_trade(executions: DataFrame) -> DataFrame:
    return latest_opening_trade_of(contract_union(executions))
