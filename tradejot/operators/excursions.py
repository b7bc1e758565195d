"""How far the market went against and in favour of each trade while it was held.

The lowest and highest price of every second, pair of seconds, four seconds and so
on is known per instrument. Any stretch of time is made of at most two such blocks of
each length, so a trade meets a few dozen rows however long it was held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradejot.operators.round_trips import round_trip_trades, trade_fills

MARKET = ["contract_type", "symbol"]


def _levels(intervals: DataFrame) -> int:
    """Lengths of blocks, as powers of 2, that the longest interval needs."""
    longest = intervals.agg(F.max(F.col("exit_time") - F.col("entry_time"))).first()[0] or 0
    return (longest + 1).bit_length()


def price_ranges(prices: DataFrame, intervals: DataFrame) -> DataFrame:
    """``low`` and ``high`` of ``prices(at, price)`` for each distinct interval, its ends included."""
    intervals = intervals.select(*MARKET, "entry_time", "exit_time").distinct()
    levels = F.sequence(F.lit(0), F.lit(_levels(intervals) - 1))
    low, high = F.min("price").alias("low"), F.max("price").alias("high")
    seconds = prices.groupBy(*MARKET, "at").agg(low, high)
    blocks = (
        seconds.withColumn("level", F.explode(levels))
        .groupBy(*MARKET, "level", F.expr("shiftright(at, level)").alias("block"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    # At each length the blocks in between start at ``first`` and end before ``last``; only odd ends stand alone.
    first, last = F.expr("shiftright(entry_time + shiftleft(1L, level) - 1, level)"), F.expr("shiftright(exit_time + 1, level)")
    ends = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("last") % 2 == 1, F.col("last") - 1))
    parts = (
        intervals.withColumn("level", F.explode(levels))
        .withColumns({"first": first, "last": last})
        .filter("first < last")
        .withColumn("block", F.explode(F.array_compact(ends)))
    )
    return parts.join(blocks, [*MARKET, "level", "block"]).groupBy(*MARKET, "entry_time", "exit_time").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def trade_excursions(executions: DataFrame) -> DataFrame:
    """The worst and best market price of each round trip, and their distance from its entry price."""
    trades = round_trip_trades(executions)
    prices = trade_fills(executions).select(*MARKET, F.col("fill_time").alias("at"), F.col("exec_price").alias("price"))
    met = trades.join(price_ranges(prices, trades), [*MARKET, "entry_time", "exit_time"])
    is_long = F.col("direction") == "long"
    away = lambda price: F.try_divide(F.abs(F.col(price).cast("double") - F.col("entry_price")), F.col("entry_price"))
    return met.withColumns({
        "worst_price": F.when(is_long, F.col("low")).otherwise(F.col("high")),
        "best_price": F.when(is_long, F.col("high")).otherwise(F.col("low")),
    }).select(
        "open_exec_id", "close_exec_id", "account_id", *MARKET, F.initcap("direction").alias("side"),
        "worst_price", "best_price", away("worst_price").alias("against"), away("best_price").alias("in_favour"),
    )
