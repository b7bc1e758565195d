"""Where the landed fills don't explain how a position changed between two polls.

Polls and fills of a position go along one time axis with a running sum of what
was filled. Between two polls the sum should grow as the position's size did. The
axis is cut into ranges, so that a busy position spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradejot.operators.positions import ENTRY_KEY
from tradejot.operators.ranking import running
from tradejot.operators.round_trips import trade_fills

POSITION = ["account_id", "contract_type", "symbol"]
_WIDE = "decimal(29,8)"


def missing_fills(snapshots: DataFrame, executions: DataFrame) -> DataFrame:
    """Each two consecutive polls of a position whose difference isn't what was filled between them.

    A position's size is that of its buy entries less that of its sell entries.
    Fills count from just after the first poll up to the second, however late they landed.
    """
    signed = lambda buy, sell, amount: F.when(F.col("side") == buy, F.col(amount)).when(F.col("side") == sell, -F.col(amount)).otherwise(0).cast(_WIDE)
    polls = (
        snapshots.dropDuplicates(ENTRY_KEY)
        .groupBy(*POSITION, F.col("poll_ts").alias("at"))
        .agg(F.coalesce(F.sum(signed("Buy", "Sell", "size")), F.lit(0)).cast(_WIDE).alias("net"))
    )
    fills = trade_fills(executions).select(
        *POSITION, F.timestamp_seconds("fill_time").alias("at"), "exec_id", signed("Buy", "Sell", "exec_qty").alias("qty")
    )
    events = fills.unionByName(polls, allowMissingColumns=True)
    order = [F.col("at").asc(), F.col("net").isNotNull().asc(), F.col("exec_id").asc()]
    filled = running(events, POSITION, order, {"filled": ("sum", F.coalesce("qty", F.lit(0)).cast(_WIDE))}).filter("net is not null")
    before = Window.partitionBy(*POSITION).orderBy("at")
    change = {c: (F.col(c) - F.lag(c).over(before)).cast(_WIDE) for c in ("net", "filled")}
    pairs = filled.select(*POSITION, F.lag("at").over(before).alias("from_ts"), F.col("at").alias("to_ts"), change["net"].alias("size_change"), change["filled"].alias("filled"))
    return pairs.withColumn("missing", (F.col("size_change") - F.col("filled")).cast(_WIDE)).filter("missing <> 0")
