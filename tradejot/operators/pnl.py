"""Closed profit-and-loss records.

Each record is re-sent by later polls; the current version of a record is its
row with the greatest ``poll_ts``. Amounts are in the coin for inverse and in
USDT for usdt_perp; reports never convert between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradejot.functions.numbers import round_half_up
from tradejot.functions.times import utc_date_of_epoch, utc_iso_of_epoch
from tradejot.operators.positions import open_instruments
from tradejot.operators.ranking import latest_per_key, running

# Keys of the varying part of a record that become columns when stacking.
EXTRA_FIELDS = ("user_id", "exec_type", "trade_time", "note")


def current_pnl(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["pnl_id"], [F.col("poll_ts").desc()])


def pnl_for_open_positions(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Records of instruments the account holds open in its latest snapshot."""
    cur = current_pnl(records)
    return cur.join(
        open_instruments(snapshots), ["account_id", "contract_type", "symbol"], "left_semi"
    ).select("pnl_id", "account_id", "contract_type", "symbol", "closed_pnl", "created_at")


def pnl_union(
    records: DataFrame, fields: tuple[str, ...] = EXTRA_FIELDS, symbols: list[str] | None = None
) -> DataFrame:
    """All records, or those of ``symbols``, in one table; the named keys of ``extra`` become columns."""
    cur = current_pnl(records)
    if symbols is not None:
        cur = cur.filter(F.col("symbol").isin(symbols))
    extras = [F.try_element_at(F.col("extra"), F.lit(k)).alias(k) for k in fields]
    return cur.select("pnl_id", "account_id", "symbol", "closed_pnl", "created_at", *extras)


def realized_pnl_daily(records: DataFrame) -> DataFrame:
    cur = current_pnl(records).withColumn("utc_day", utc_date_of_epoch(F.col("created_at")))
    return cur.groupBy("account_id", "contract_type", "symbol", "utc_day").agg(
        F.sum(F.col("closed_pnl")).alias("pnl"), F.count(F.lit(1)).alias("records")
    )


def closed_trade_journal(records: DataFrame, market: str = "Cryptocurrency", exchange: str = "Bybit") -> DataFrame:
    """One exit journal entry per record; a closing 'Sell' closes a long."""
    cur = current_pnl(records)
    return cur.select(
        "pnl_id",
        "account_id",
        F.col("symbol").alias("asset"),
        F.lit("exit").alias("name"),
        round_half_up(F.col("avg_exit_price"), 5).alias("exit_price"),
        utc_iso_of_epoch(F.col("created_at")).alias("exit_date"),
        F.when(F.coalesce(F.col("side") == "Sell", F.lit(False)), "Long").otherwise("Short").alias("side"),
        F.col("closed_pnl").alias("pnl"),
        F.lit(market).alias("market"),
        F.lit(exchange).alias("exchange"),
    )


def closed_pnl_curve(records: DataFrame, symbols: str | list[str]) -> DataFrame:
    """Each record of one symbol, or of a list, with its position's running result and drawdown.

    The drawdown is how far the running result stands below its highest value
    so far, or below 0 if it was never above. Amounts stay in the coin for inverse
    contracts. A null result adds nothing.
    """
    if not isinstance(symbols, (str, list, tuple)) or not all(isinstance(s, str) for s in symbols):
        raise TypeError("symbols must be one symbol or a list of symbols")
    chosen = current_pnl(records).filter(F.col("symbol").isin([symbols] if isinstance(symbols, str) else list(symbols)))
    columns = ["pnl_id", "account_id", "contract_type", "symbol", "created_at", "closed_pnl"]
    position, order = columns[1:4], [F.col("created_at").asc(), F.col("pnl_id").asc()]
    curve = running(chosen.select(*columns), position, order, {"running_pnl": ("sum", F.coalesce("closed_pnl", F.lit(0.0)))})
    curve = running(curve, position, order, {"_best": ("max", F.greatest("running_pnl", F.lit(0.0)))})
    return curve.select(*columns, "running_pnl", (F.col("_best") - F.col("running_pnl")).alias("drawdown"))
