"""Journal entries: projecting trades into the seven journal properties.

A journal entry is ``Name`` ('trade'), ``Asset``, ``Entry Price`` (rounded
half-up to 5 places), ``Entry Date`` (UTC ``yyyy-MM-ddTHH:mm:ss``), ``Side``
('Long' or 'Short'), ``Market`` and ``Exchange``. Each candidate also carries
the state key and record that mark it as logged once it is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.numbers import round_half_up, trim_space
from tradejot.functions.records import derivatives_state_key, side_label, spot_state_key
from tradejot.functions.times import utc_iso_of_epoch, utc_iso_of_ts
from tradejot.operators.orders import latest_opening_trade_of, opening_trades_of
from tradejot.operators.positions import open_instruments
from tradejot.operators.fills import supported_fills
from tradejot.operators.spot import latest_buy_orders, spot_orders
from tradejot.operators.state import unlogged

DEFAULT_MARKET = "Cryptocurrency"
DERIVATIVES_EXCHANGE = "Bybit"
SPOT_EXCHANGE = "Coinbase"

ENTRY_COLUMNS = ["account_id", "exchange", "asset", "name", "entry_price", "entry_date", "side", "market"]


def derivatives_entries_of(
    latest: DataFrame, market: str = DEFAULT_MARKET, exchange: str = DERIVATIVES_EXCHANGE
) -> DataFrame:
    """Journal entries (and their state record) for latest opening trades."""
    record = F.create_map(
        F.lit("symbol"), F.col("symbol"),
        F.lit("side"), F.col("side"),
        F.lit("exec_time"), F.col("entry_time").cast(T.StringType()),
    )
    return latest.select(
        "account_id",
        "contract_type",
        F.col("symbol").alias("asset"),
        F.lit("trade").alias("name"),
        round_half_up(F.col("exec_price"), 5).alias("entry_price"),
        utc_iso_of_epoch(F.col("entry_time")).alias("entry_date"),
        side_label(F.col("side"), "Buy").alias("side"),
        F.lit(market).alias("market"),
        F.lit(exchange).alias("exchange"),
        derivatives_state_key(F.col("symbol")).alias("state_key"),
        record.alias("record"),
        "tie",
    )


def journal_entries(executions: DataFrame, market: str = DEFAULT_MARKET, exchange: str = DERIVATIVES_EXCHANGE) -> DataFrame:
    """Latest opening trade of every instrument as a journal entry (no position or state filter)."""
    latest = latest_opening_trade_of(opening_trades_of(supported_fills(executions)))
    return derivatives_entries_of(latest, market, exchange).select(
        "account_id", "contract_type", "asset", "name", "entry_price", "entry_date",
        "side", "market", "exchange",
    )


def fills_of_open_positions(executions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Current fills of the instruments each account holds open.

    The semi-join runs after each fill's current version is chosen and before
    the order rollup: a trade groups fills of one instrument only, so the
    rollup of the kept fills equals the rollup of all fills restricted to open
    instruments, and the aggregation shuffles only fills of open positions.
    """
    return supported_fills(executions).join(
        open_instruments(snapshots), ["account_id", "contract_type", "symbol"], "left_semi"
    )


def derivatives_candidates(executions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest opening trade of every open position, as entries with state records."""
    trades = opening_trades_of(fills_of_open_positions(executions, snapshots))
    return derivatives_entries_of(latest_opening_trade_of(trades))


def trades_in_open_positions(executions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Opening trades of the instruments each account holds open."""
    return opening_trades_of(fills_of_open_positions(executions, snapshots))


def spot_entries_of(latest: DataFrame, market: str = DEFAULT_MARKET, exchange: str = SPOT_EXCHANGE) -> DataFrame:
    """Journal entries (and state records) for latest BUY spot orders."""
    record = F.create_map(
        F.lit("order_id"), F.col("order_id"),
        F.lit("product_id"), F.col("product_id"),
        F.lit("side"), F.lit("BUY"),
        F.lit("date"), F.col("trade_date").cast(T.StringType()),
    )
    return latest.select(
        "account_id",
        F.col("product_id").alias("asset"),
        F.lit("trade").alias("name"),
        F.col("price").alias("entry_price"),
        utc_iso_of_ts(F.col("first_ts")).alias("entry_date"),
        F.lit("Long").alias("side"),
        F.lit(market).alias("market"),
        F.lit(exchange).alias("exchange"),
        spot_state_key(F.col("product_id")).alias("state_key"),
        record.alias("record"),
        "order_id",
        "product_id",
        "trade_date",
    )


def spot_candidates(fills: DataFrame) -> DataFrame:
    return spot_entries_of(latest_buy_orders(spot_orders(fills)))


def derivatives_journal(executions: DataFrame, snapshots: DataFrame, state: DataFrame) -> DataFrame:
    """New derivatives entries: candidates not already held by the state."""
    return unlogged(derivatives_candidates(executions, snapshots), state).select(
        "account_id", "contract_type", "asset", "name", "entry_price", "entry_date",
        "side", "market", "exchange", "state_key", "record",
    )


def spot_journal(fills: DataFrame, state: DataFrame) -> DataFrame:
    """New spot entries: latest BUY orders not already held by the state."""
    return unlogged(spot_candidates(fills), state).select(
        "account_id", "asset", "name", "entry_price", "entry_date", "side", "market",
        "exchange", "state_key", "record", "order_id", "product_id", "trade_date", "change_kind",
    )


def unified_journal(executions: DataFrame, snapshots: DataFrame, fills: DataFrame) -> DataFrame:
    """Both venues' candidate entries stacked by name, before any state check."""
    d = derivatives_candidates(executions, snapshots).select(*ENTRY_COLUMNS, "state_key", "record")
    s = spot_candidates(fills).select(*ENTRY_COLUMNS, "state_key", "record")
    return d.unionByName(s)


def logged_trades(decoded: DataFrame) -> DataFrame:
    """What identifies a logged trade on a decoded journal page, once each; nulls identify none."""
    exchange = F.lower(trim_space(F.col("exchange")))
    return decoded.select("account_id", "asset", "entry_date", exchange.alias("_exchange")).dropna().distinct()


def missing_entries(executions: DataFrame, fills: DataFrame, decoded: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every opening trade of both venues' history that the journal lacks, as an entry with its ``trade_ref``.

    Unlike a poll, which logs the latest trade of an instrument, this takes them
    all, whether a position is still open or not.
    """
    opened = derivatives_entries_of(opening_trades_of(supported_fills(executions)))
    bought = spot_entries_of(spot_orders(fills).filter("side = 'BUY'"))
    trades = opened.select(*ENTRY_COLUMNS, F.col("tie").cast("string").alias("trade_ref")).unionByName(
        bought.select(*ENTRY_COLUMNS, F.col("order_id").alias("trade_ref"))
    )
    trades = trades.withColumn("_exchange", F.lower("exchange")).join(
        logged_trades(decoded), ["account_id", "asset", "entry_date", "_exchange"], "left_anti"
    )
    known = accounts.select("account_id", F.col("journal_database_id").alias("database_id"))
    return trades.join(known, "account_id").select(
        "account_id", "exchange", "asset", "trade_ref", "side", "entry_date", "database_id", "name", "entry_price", "market"
    )


VENUES = ("derivatives", "spot")


def new_entries(
    executions: DataFrame,
    snapshots: DataFrame,
    fills: DataFrame,
    state: DataFrame,
    venues: tuple[str, ...] = VENUES,
) -> DataFrame:
    """One run's new entries of the given venues, with the state record each one logs."""
    parts = []
    if "derivatives" in venues:
        d = derivatives_journal(executions, snapshots, state)
        parts.append(d.select(*ENTRY_COLUMNS, "contract_type", "state_key", "record"))
    if "spot" in venues:
        s = spot_journal(fills, state).withColumn("contract_type", F.lit(None).cast(T.StringType()))
        parts.append(s.select(*ENTRY_COLUMNS, "contract_type", "state_key", "record"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def page_requests(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Page-create request bodies, one per entry whose account is known.

    Null values are written as JSON null, never dropped. The accounts table is
    joined on its key; Spark picks a broadcast at run time only when it is small.
    """
    def select(name: str) -> F.Column:
        return F.struct(F.struct(F.col(name).alias("name")).alias("select"))

    body = F.struct(
        F.struct(F.col("journal_database_id").alias("database_id")).alias("parent"),
        F.struct(
            F.struct(
                F.array(F.struct(F.struct(F.col("name").alias("content")).alias("text"))).alias("title")
            ).alias("Name"),
            select("asset").alias("Asset"),
            F.struct(F.col("entry_price").alias("number")).alias("Entry Price"),
            F.struct(F.struct(F.col("entry_date").alias("start")).alias("date")).alias("Entry Date"),
            select("side").alias("Side"),
            select("market").alias("Market"),
            select("exchange").alias("Exchange"),
        ).alias("properties"),
    )
    joined = entries.join(accounts.select("account_id", "journal_database_id"), "account_id")
    return joined.select(
        "account_id",
        "exchange",
        "asset",
        F.to_json(body, {"ignoreNullFields": "false"}).alias("request"),
    )


def write_outbox(requests: DataFrame, outbox_path: str) -> None:
    """Write one request body per line to the outbox folder."""
    requests.select("request").write.mode("overwrite").text(outbox_path)
