"""Derivatives fills: de-duplication of overlapping polls and per-fill views.

Every poll re-sends recent history, so a fill (``exec_id``) can land several
times. The current version of a fill is its row with the greatest
``poll_ts``; rows equal in (exec_id, poll_ts) are copies. Contract types other
than ``inverse`` and ``usdt_perp`` are not supported by the journal and are
rejected. Each supported fill gets one ``fill_time`` (epoch seconds):
``exec_time`` for inverse, ``trade_time`` for usdt_perp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradejot.functions.times import utc_clock_of_epoch, utc_date_of_epoch
from tradejot.operators.ranking import latest_per_key, position_in_order

SUPPORTED_CONTRACTS = ("inverse", "usdt_perp")


def current_fills(executions: DataFrame) -> DataFrame:
    """One row per exec_id: the version from the newest poll."""
    return latest_per_key(executions, ["exec_id"], [F.col("poll_ts").desc()])


def fill_time(contract_type: Column, exec_time: Column, trade_time: Column) -> Column:
    return F.when(contract_type == "inverse", exec_time).when(
        contract_type == "usdt_perp", trade_time
    )


def with_fill_time(fills: DataFrame) -> DataFrame:
    return fills.withColumn(
        "fill_time", fill_time(F.col("contract_type"), F.col("exec_time"), F.col("trade_time"))
    )


def supported_fills(executions: DataFrame) -> DataFrame:
    """Current versions of inverse and usdt_perp fills, with ``fill_time``."""
    cur = current_fills(executions)
    return with_fill_time(cur.filter(F.col("contract_type").isin(*SUPPORTED_CONTRACTS)))


def rejected_fills(executions: DataFrame) -> DataFrame:
    """Current versions of fills whose contract type the journal cannot handle."""
    cur = current_fills(executions)
    return cur.filter(~F.coalesce(F.col("contract_type").isin(*SUPPORTED_CONTRACTS), F.lit(False)))


def normalize_contracts(executions: DataFrame, rejected_path: str | None = None) -> DataFrame:
    """Supported fills with one time column and its timestamp.

    When ``rejected_path`` is given, fills of other contract types are written
    there (replacing what a previous run left).
    """
    if rejected_path is not None:
        rejected_fills(executions).write.mode("overwrite").parquet(rejected_path)
    return supported_fills(executions).select(
        "exec_id",
        "account_id",
        "contract_type",
        "symbol",
        "fill_time",
        F.timestamp_seconds("fill_time").alias("fill_ts"),
    )


def filter_exec_type(executions: DataFrame, exec_type: str = "Trade") -> DataFrame:
    """Inverse fills of one execution type (exact, case-sensitive)."""
    f = supported_fills(executions)
    return f.filter((F.col("contract_type") == "inverse") & (F.col("exec_type") == exec_type)).select(
        "exec_id", "account_id", "symbol", "exec_type", "fill_time"
    )


def select_symbols(executions: DataFrame, symbols: str | list[str]) -> DataFrame:
    """Fills whose symbol equals one of ``symbols`` (one string or a list)."""
    if isinstance(symbols, str):
        wanted = [symbols]
    elif isinstance(symbols, list) and all(isinstance(s, str) for s in symbols):
        wanted = list(symbols)
    else:
        raise TypeError("symbols must be a string or a list of strings")
    # The symbol filter is applied after choosing each fill's current version,
    # since an older version must not win because a newer one was filtered out.
    return current_fills(executions).filter(F.col("symbol").isin(*wanted)).select(
        "exec_id", "account_id", "contract_type", "symbol", "exec_type"
    )


def epoch_date_time(executions: DataFrame) -> DataFrame:
    """UTC date and time of day of each supported fill."""
    f = supported_fills(executions)
    return f.select(
        "exec_id",
        utc_date_of_epoch(F.col("fill_time")).alias("exec_date_utc"),
        utc_clock_of_epoch(F.col("fill_time")).alias("exec_time_utc"),
    )


def executions_newest_first(executions: DataFrame) -> DataFrame:
    """Supported fills newest first (fill time, then exec_id), and numbered so."""
    f = supported_fills(executions).select("exec_id", "account_id", "symbol", "fill_time")
    order = [F.col("fill_time").desc_nulls_last(), F.col("exec_id").desc()]
    return position_in_order(f, order, "place")


def dedupe_polled_executions(executions: DataFrame) -> DataFrame:
    """One row per fill with when it first and last landed and how often.

    A single aggregation: ``max_by`` picks the newest version's values and the
    landing statistics come from the same pass, with map-side partial
    aggregation.
    """
    newest = F.max_by(F.struct("account_id", "contract_type", "symbol"), "poll_ts")
    return executions.groupBy("exec_id").agg(
        newest.alias("_v"),
        F.min("poll_ts").alias("first_poll_ts"),
        F.max("poll_ts").alias("last_poll_ts"),
        F.count(F.lit(1)).alias("landings"),
    ).select(
        "exec_id", "_v.account_id", "_v.contract_type", "_v.symbol",
        "first_poll_ts", "last_poll_ts", "landings",
    )


def late_fills(executions: DataFrame, max_delay_s: int = 600) -> DataFrame:
    """Supported fills that first landed more than ``max_delay_s`` after they happened."""
    # The same shuffle by fill serves the first landing and the current version.
    first = F.min("poll_ts").over(Window.partitionBy("exec_id"))
    delay = F.unix_micros("first_poll_ts") - F.col("fill_time") * 1_000_000
    return (
        supported_fills(executions.withColumn("first_poll_ts", first))
        .filter(delay > max_delay_s * 1_000_000)
        .withColumn("delay_s", F.unix_seconds("first_poll_ts") - F.col("fill_time"))
        .select("exec_id", "account_id", "symbol", "fill_time", "first_poll_ts", "delay_s")
    )
