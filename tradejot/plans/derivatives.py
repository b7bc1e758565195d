"""Batch jobs over the derivatives tables, one per report.

Each job takes the Spark session and the folder holding the stored tables,
reads what it needs with declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradejot.operators import fills as fl
from tradejot.operators import journal as jr
from tradejot.operators import orders as od
from tradejot.operators import positions as ps
from tradejot.operators import round_trips as rt
from tradejot.plans.journal_batch import DEFAULT_RUN_TS, batch_rows, next_batch_id, run_journal_batch
from tradejot.session import run_folder
from tradejot.sources.tables import read_table


def _execs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "perp_executions")


def _snaps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "position_snapshots")


def inverse_orders(spark: SparkSession, root: str) -> DataFrame:
    return od.inverse_orders(_execs(spark, root))


def weighted_exec_price(spark: SparkSession, root: str) -> DataFrame:
    return od.weighted_exec_price(_execs(spark, root))


def orders_with_price(spark: SparkSession, root: str) -> DataFrame:
    return od.orders_with_price(_execs(spark, root))


def opening_orders(spark: SparkSession, root: str) -> DataFrame:
    return od.opening_orders(_execs(spark, root))


def linear_opening_fills(spark: SparkSession, root: str) -> DataFrame:
    return od.linear_opening_fills(_execs(spark, root))


def contract_union(spark: SparkSession, root: str) -> DataFrame:
    return od.contract_union(_execs(spark, root))


def latest_opening_trade(spark: SparkSession, root: str) -> DataFrame:
    return od.latest_opening_trade(_execs(spark, root))


def trades_in_open_positions(spark: SparkSession, root: str) -> DataFrame:
    return jr.trades_in_open_positions(_execs(spark, root), _snaps(spark, root))


def journal_entries(spark: SparkSession, root: str) -> DataFrame:
    return jr.journal_entries(_execs(spark, root))


def derivatives_journal(
    spark: SparkSession,
    root: str,
    journal_path: str | None = None,
    rejected_path: str | None = None,
    batch_id: int | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """One derivatives poll over all accounts: commit new journal entries, return them.

    Fills of unsupported contract types go to ``rejected_path``. The latest
    opening trade of every open position that the state does not hold yet is
    committed with its state record as journal batch ``batch_id``, by default the next one.
    """
    execs = _execs(spark, root)
    fl.rejected_fills(execs).write.mode("overwrite").parquet(rejected_path or run_folder(spark, "rejected-fills"))
    path = journal_path or run_folder(spark, "journal")
    batch_id = next_batch_id(spark, path) if batch_id is None else batch_id
    log = run_journal_batch(
        spark, execs, _snaps(spark, root), read_table(spark, root, "spot_fills"),
        read_table(spark, root, "trade_state"), path, batch_id, run_ts, venues=("derivatives",),
    )
    return batch_rows(log, batch_id, "derivatives").select(
        "account_id", "contract_type", "asset", "name", "entry_price", "entry_date",
        "side", "market", "exchange",
    )


def filter_exec_type(spark: SparkSession, root: str) -> DataFrame:
    return fl.filter_exec_type(_execs(spark, root), "Trade")


def select_symbols(spark: SparkSession, root: str) -> DataFrame:
    return fl.select_symbols(_execs(spark, root), ["BTCUSD", "ETHUSDT"])


def normalize_contracts(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    path = rejected_path or run_folder(spark, "rejected-fills")
    return fl.normalize_contracts(_execs(spark, root), path)


def epoch_date_time(spark: SparkSession, root: str) -> DataFrame:
    return fl.epoch_date_time(_execs(spark, root))


def executions_newest_first(spark: SparkSession, root: str) -> DataFrame:
    return fl.executions_newest_first(_execs(spark, root))


def dedupe_polled_executions(spark: SparkSession, root: str) -> DataFrame:
    return fl.dedupe_polled_executions(_execs(spark, root))


def late_fills(spark: SparkSession, root: str) -> DataFrame:
    return fl.late_fills(_execs(spark, root), 600)


def latest_position_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ps.latest_position_snapshot(_snaps(spark, root))


def open_positions(spark: SparkSession, root: str) -> DataFrame:
    return ps.open_positions(_snaps(spark, root))


def open_exposure(spark: SparkSession, root: str) -> DataFrame:
    return ps.open_exposure(_snaps(spark, root))


def position_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return ps.position_per_symbol(_snaps(spark, root))


def open_symbols(spark: SparkSession, root: str) -> DataFrame:
    return ps.open_symbols(_snaps(spark, root))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    return ps.coerce_numeric(_snaps(spark, root))


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    return ps.position_changes(_snaps(spark, root))


def round_trip_trades(spark: SparkSession, root: str) -> DataFrame:
    return rt.round_trip_trades(_execs(spark, root))
