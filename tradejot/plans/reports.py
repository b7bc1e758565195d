"""Batch reports over closed PnL, fills activity and reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradejot.operators import activity as ac
from tradejot.operators import pnl as pn
from tradejot.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def pnl_for_open_positions(spark: SparkSession, root: str) -> DataFrame:
    return pn.pnl_for_open_positions(_t(spark, root, "closed_pnl_records"), _t(spark, root, "position_snapshots"))


def pnl_union(spark: SparkSession, root: str) -> DataFrame:
    return pn.pnl_union(_t(spark, root, "closed_pnl_records"))


def realized_pnl_daily(spark: SparkSession, root: str) -> DataFrame:
    return pn.realized_pnl_daily(_t(spark, root, "closed_pnl_records"))


def closed_trade_journal(spark: SparkSession, root: str) -> DataFrame:
    return pn.closed_trade_journal(_t(spark, root, "closed_pnl_records"))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    return ac.account_activity(_t(spark, root, "perp_executions"))


def account_daily_fees(spark: SparkSession, root: str) -> DataFrame:
    return ac.account_daily_fees(_t(spark, root, "perp_executions"))


def funding_payments(spark: SparkSession, root: str) -> DataFrame:
    return ac.funding_payments(_t(spark, root, "perp_executions"))


def fill_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ac.fill_price_quantiles(_t(spark, root, "perp_executions"))


def approx_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ac.approx_active_accounts(_t(spark, root, "perp_executions"))


def unknown_instruments(spark: SparkSession, root: str) -> DataFrame:
    return ac.unknown_instruments(
        _t(spark, root, "perp_executions"),
        _t(spark, root, "position_snapshots"),
        _t(spark, root, "spot_fills"),
        _t(spark, root, "instruments"),
    )
