"""Round trips: closing fills matched first-in-first-out to earlier opening fills.

A position is (account_id, contract_type, symbol, direction). A fill opens
``exec_qty - closed_size`` in the direction of its side (Buy opens long) and
closes ``closed_size`` of the opposite direction (a Sell closes long). See ``matching``
for how.

The result per pair: quantity, entry and exit time and price, holding time and
realized result (USDT for usdt_perp, coin for inverse contracts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.operators.fills import supported_fills
from tradejot.operators.matching import first_in_first_out

POSITION = ["account_id", "contract_type", "symbol", "direction"]


def trade_fills(executions: DataFrame) -> DataFrame:
    """Current fills of ordinary trades that have a side and a time."""
    return supported_fills(executions).filter(
        (F.col("exec_type") == "Trade") & F.col("side").isin("Buy", "Sell") & F.col("fill_time").isNotNull()
    )


def _legs(trades: DataFrame) -> DataFrame:
    """Each fill as what it opens of one direction and what it closes of the other."""
    buys, none = F.col("side") == "Buy", F.lit(0).cast("decimal(19,8)")
    opens = F.struct(
        F.when(buys, "long").otherwise("short").alias("direction"),
        (F.col("exec_qty") - F.col("closed_size")).cast("decimal(19,8)").alias("opened"),
        none.alias("closed"),
    )
    closes = F.struct(
        F.when(buys, "short").otherwise("long").alias("direction"), none.alias("opened"), F.col("closed_size").alias("closed")
    )
    legs = trades.withColumn("leg", F.explode(F.array(opens, closes)))
    return legs.select(
        "account_id", "contract_type", "symbol", "exec_id", "fill_time", "exec_price", "leg.*"
    ).filter("opened > 0 or closed > 0")


def round_trip_trades(executions: DataFrame) -> DataFrame:
    info = ["exec_id", "fill_time", "exec_price"]
    matched = first_in_first_out(_legs(trade_fills(executions)), POSITION, ["fill_time", "exec_id"], info)
    entry, exit_ = F.col("o.exec_price").cast(T.DoubleType()), F.col("c.exec_price").cast(T.DoubleType())
    sign = F.when(F.col("direction") == "long", 1.0).otherwise(-1.0)
    gain = F.when(F.col("contract_type") == "inverse", 1.0 / entry - 1.0 / exit_).otherwise(exit_ - entry)
    return matched.select(
        *POSITION,
        F.col("o.exec_id").alias("open_exec_id"),
        F.col("c.exec_id").alias("close_exec_id"),
        F.col("qty").cast(T.DoubleType()).alias("qty"),
        F.col("o.fill_time").alias("entry_time"),
        F.col("c.fill_time").alias("exit_time"),
        (F.col("c.fill_time") - F.col("o.fill_time")).alias("holding_s"),
        entry.alias("entry_price"),
        exit_.alias("exit_price"),
        (sign * gain * F.col("qty").cast(T.DoubleType())).alias("realized"),
    )
