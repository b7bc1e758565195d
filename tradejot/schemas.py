"""Declared schemas of the stored tables.

Every reader passes one of these to ``spark.read.schema(...)`` so that a job
never infers types from the data and fails early when a file drifts.
Prices are DECIMAL(18,8) and amounts DECIMAL(19,8): their product fits
DECIMAL(38,16) exactly, so order rollups do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)
AMOUNT = T.DecimalType(19, 8)
RECORD = T.MapType(T.StringType(), T.StringType())


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INSTRUMENTS = _s(
    ("symbol", T.StringType()),
    ("contract_type", T.StringType()),
    ("base_coin", T.StringType()),
    ("quote_coin", T.StringType()),
    ("tick_size", PRICE),
    ("qty_step", AMOUNT),
    ("status", T.StringType()),
    ("listed_date", T.DateType()),
)

TRADER_ACCOUNTS = _s(
    ("account_id", T.LongType()),
    ("display_name", T.StringType()),
    ("journal_database_id", T.StringType()),
    ("derivatives_enabled", T.BooleanType()),
    ("spot_enabled", T.BooleanType()),
    ("status", T.StringType()),
    ("time_zone", T.StringType()),
    ("created_ts", T.TimestampType()),
)

PERP_EXECUTIONS = _s(
    ("exec_id", T.LongType()),
    ("account_id", T.LongType()),
    ("contract_type", T.StringType()),
    ("symbol", T.StringType()),
    ("side", T.StringType()),
    ("order_id", T.StringType()),
    ("order_link_id", T.StringType()),
    ("order_type", T.StringType()),
    ("exec_type", T.StringType()),
    ("cross_seq", T.LongType()),
    ("exec_price", PRICE),
    ("exec_qty", AMOUNT),
    ("exec_value", AMOUNT),
    ("exec_fee", AMOUNT),
    ("fee_rate", T.DoubleType()),
    ("closed_size", AMOUNT),
    ("exec_time", T.LongType()),
    ("trade_time", T.LongType()),
    ("poll_ts", T.TimestampType()),
)

POSITION_SNAPSHOTS = _s(
    ("account_id", T.LongType()),
    ("contract_type", T.StringType()),
    ("poll_ts", T.TimestampType()),
    ("entry_pos", T.IntegerType()),
    ("symbol", T.StringType()),
    ("side", T.StringType()),
    ("size", AMOUNT),
    ("position_value", T.StringType()),
    ("entry_price", T.StringType()),
    ("leverage", T.StringType()),
    ("unrealised_pnl", T.DoubleType()),
    ("is_isolated", T.BooleanType()),
)

SPOT_FILLS = _s(
    ("entry_id", T.StringType()),
    ("trade_id", T.StringType()),
    ("order_id", T.StringType()),
    ("account_id", T.LongType()),
    ("user_id", T.StringType()),
    ("product_id", T.StringType()),
    ("side", T.StringType()),
    ("price", T.StringType()),
    ("size", T.StringType()),
    ("commission", T.StringType()),
    ("sequence_timestamp", T.StringType()),
    ("trade_type", T.StringType()),
    ("liquidity_indicator", T.StringType()),
    ("size_in_quote", T.BooleanType()),
    ("poll_ts", T.TimestampType()),
)

CLOSED_PNL_RECORDS = _s(
    ("pnl_id", T.LongType()),
    ("account_id", T.LongType()),
    ("contract_type", T.StringType()),
    ("symbol", T.StringType()),
    ("order_id", T.StringType()),
    ("side", T.StringType()),
    ("qty", AMOUNT),
    ("order_price", PRICE),
    ("order_type", T.StringType()),
    ("closed_size", AMOUNT),
    ("cum_entry_value", T.DoubleType()),
    ("avg_entry_price", T.DoubleType()),
    ("cum_exit_value", T.DoubleType()),
    ("avg_exit_price", T.DoubleType()),
    ("closed_pnl", T.DoubleType()),
    ("fill_count", T.IntegerType()),
    ("leverage", T.DoubleType()),
    ("created_at", T.LongType()),
    ("extra", RECORD),
    ("poll_ts", T.TimestampType()),
)

LANDED_RESPONSES = _s(
    ("response_id", T.LongType()),
    ("account_id", T.LongType()),
    ("feed", T.StringType()),
    ("contract_type", T.StringType()),
    ("poll_ts", T.TimestampType()),
    ("page", T.IntegerType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
)

JOURNAL_PAGES = _s(
    ("page_id", T.StringType()),
    ("account_id", T.LongType()),
    ("database_id", T.StringType()),
    ("created_time", T.TimestampType()),
    ("last_edited_time", T.TimestampType()),
    ("archived", T.BooleanType()),
    ("page_json", T.StringType()),
)

TRADE_STATE = _s(
    ("account_id", T.LongType()),
    ("state_key", T.StringType()),
    ("record", RECORD),
    ("saved_ts", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "instruments": INSTRUMENTS,
    "trader_accounts": TRADER_ACCOUNTS,
    "perp_executions": PERP_EXECUTIONS,
    "position_snapshots": POSITION_SNAPSHOTS,
    "spot_fills": SPOT_FILLS,
    "closed_pnl_records": CLOSED_PNL_RECORDS,
    "landed_responses": LANDED_RESPONSES,
    "journal_pages": JOURNAL_PAGES,
    "trade_state": TRADE_STATE,
}

# Journal rows as the engine writes them: the seven page properties plus the
# account and venue they belong to.
JOURNAL_ENTRY = _s(
    ("account_id", T.LongType()),
    ("exchange", T.StringType()),
    ("asset", T.StringType()),
    ("name", T.StringType()),
    ("entry_price", T.DoubleType()),
    ("entry_date", T.StringType()),
    ("side", T.StringType()),
    ("market", T.StringType()),
)
