"""The same reports written as plain SQL for DuckDB, to cross-check the Spark jobs.

Each constant is one complete statement over the stored tables registered as
views under their own names. They state what a report returns in the most
direct way (whole-table windows, correlated EXISTS), which is fine for a
single machine check and exactly what the Spark jobs avoid at scale.
"""

from __future__ import annotations

# Current version of each fill (newest poll), supported contract types only,
# with one fill time column.
_FILLS = r"""
cur_fills AS (
  SELECT * FROM perp_executions
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY poll_ts DESC) = 1
),
fills AS (
  SELECT *, CASE contract_type WHEN 'inverse' THEN exec_time ELSE trade_time END AS fill_time
  FROM cur_fills WHERE contract_type IN ('inverse', 'usdt_perp')
)"""

# Inverse orders with exact sums and the value-weighted price.
_INVERSE = r"""
inv AS (
  SELECT account_id, symbol, cross_seq, side,
         SUM(closed_size) AS closed_sum, SUM(exec_fee) AS fee_sum, SUM(exec_qty) AS qty_sum,
         SUM(exec_value) AS value_sum, MIN(fill_time) AS exec_time, MAX(fill_time) AS last_time,
         CAST(SUM(exec_price * exec_value) AS DOUBLE) / NULLIF(CAST(SUM(exec_value) AS DOUBLE), 0) AS price
  FROM fills
  WHERE contract_type = 'inverse' AND exec_type = 'Trade' AND side IS NOT NULL AND cross_seq IS NOT NULL
  GROUP BY account_id, symbol, cross_seq, side
)"""

_OPENING = r"""
opening AS (
  SELECT account_id, 'inverse' AS contract_type, symbol, side, ROUND(price, 5) AS exec_price,
         exec_time AS entry_time, last_time AS rank_time, cross_seq AS tie
  FROM inv WHERE closed_sum = 0
  UNION ALL
  SELECT account_id, contract_type, symbol, side, ROUND(CAST(exec_price AS DOUBLE), 5),
         fill_time, fill_time, exec_id
  FROM fills WHERE contract_type = 'usdt_perp' AND exec_type = 'Trade' AND closed_size = 0
),
latest_opening AS (
  SELECT * FROM opening
  QUALIFY row_number() OVER (
    PARTITION BY account_id, contract_type, symbol
    ORDER BY rank_time DESC NULLS LAST, tie DESC NULLS LAST,
             CASE WHEN side = 'Buy' THEN 0 ELSE 1 END, side NULLS LAST) = 1
)"""

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_NUMBER = (
    r"CASE WHEN regexp_matches(" + _TRIM + r", '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    r"THEN TRY_CAST(" + _TRIM + r" AS DOUBLE) END"
)


def parse_number_sql(column: str) -> str:
    return _NUMBER.format(c=column)


# Latest positions snapshot per account and contract type, parsed.
_SNAPSHOT = r"""
snap AS (
  SELECT DISTINCT s.account_id, s.contract_type, s.poll_ts, s.entry_pos, s.symbol, s.side,
         s.position_value AS pv_raw
  FROM position_snapshots s
  JOIN (SELECT account_id, contract_type, MAX(poll_ts) AS poll_ts
        FROM position_snapshots GROUP BY account_id, contract_type) m
  USING (account_id, contract_type, poll_ts)
),
snap_parsed AS (
  SELECT *, """ + parse_number_sql("pv_raw") + r""" AS position_value FROM snap
),
open_entries AS (
  SELECT * FROM snap_parsed WHERE position_value > 0
)"""

_ISO_EPOCH = "strftime(make_timestamp(CAST({c} AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%S')"


def iso_of_epoch_sql(column: str) -> str:
    return _ISO_EPOCH.format(c=column)


# Newest stored record per (account_id, state_key).
_STATE = r"""
cur_state AS (
  SELECT account_id, state_key, record FROM trade_state
  QUALIFY row_number() OVER (PARTITION BY account_id, state_key ORDER BY saved_ts DESC) = 1
)"""


def _matches(cand: dict[str, str], stored: str) -> str:
    """SQL test: the stored map holds every candidate key with equal text."""
    parts = [
        f"(len(map_extract({stored}, '{k}')) = 1 AND map_extract({stored}, '{k}')[1] IS NOT DISTINCT FROM {v})"
        for k, v in cand.items()
    ]
    return "(" + " AND ".join(parts) + ")"


INVERSE_ORDERS = "WITH" + _FILLS + "," + _INVERSE + r"""
SELECT account_id, symbol, cross_seq, side,
       CAST(closed_sum AS DOUBLE) AS closed_size, CAST(fee_sum AS DOUBLE) AS exec_fee,
       CAST(qty_sum AS DOUBLE) AS exec_qty, CAST(value_sum AS DOUBLE) AS exec_value,
       exec_time, last_time
FROM inv"""

WEIGHTED_EXEC_PRICE = "WITH" + _FILLS + "," + _INVERSE + r"""
SELECT account_id, symbol, cross_seq, side, price AS exec_price FROM inv"""

ORDERS_WITH_PRICE = "WITH" + _FILLS + "," + _INVERSE + r"""
SELECT account_id, symbol, cross_seq, side,
       CAST(closed_sum AS DOUBLE) AS closed_size, CAST(fee_sum AS DOUBLE) AS exec_fee,
       CAST(qty_sum AS DOUBLE) AS exec_qty, CAST(value_sum AS DOUBLE) AS exec_value,
       exec_time, ROUND(price, 5) AS exec_price
FROM inv"""

OPENING_ORDERS = "WITH" + _FILLS + "," + _INVERSE + r"""
SELECT account_id, symbol, cross_seq, side, ROUND(price, 5) AS exec_price, exec_time, last_time,
       CAST(qty_sum AS DOUBLE) AS exec_qty
FROM inv WHERE closed_sum = 0"""

LINEAR_OPENING_FILLS = "WITH" + _FILLS + r"""
SELECT exec_id, account_id, symbol, side, exec_price, exec_qty, fill_time
FROM fills WHERE contract_type = 'usdt_perp' AND exec_type = 'Trade' AND closed_size = 0"""

CONTRACT_UNION = "WITH" + _FILLS + "," + _INVERSE + "," + _OPENING + r"""
SELECT * FROM opening"""

LATEST_OPENING_TRADE = "WITH" + _FILLS + "," + _INVERSE + "," + _OPENING + r"""
SELECT * FROM latest_opening"""

TRADES_IN_OPEN_POSITIONS = "WITH" + _FILLS + "," + _INVERSE + "," + _OPENING + "," + _SNAPSHOT + r"""
SELECT o.* FROM opening o
WHERE EXISTS (SELECT 1 FROM open_entries p
              WHERE p.account_id = o.account_id AND p.contract_type = o.contract_type
                AND p.symbol = o.symbol)"""

OPEN_POSITIONS = "WITH" + _SNAPSHOT + r"""
SELECT account_id, contract_type, poll_ts, entry_pos, symbol, side, position_value FROM open_entries"""

LATEST_POSITION_SNAPSHOT = "WITH" + _SNAPSHOT + r"""
SELECT account_id, contract_type, poll_ts, entry_pos, symbol, side, position_value,
       coalesce(position_value > 0, false) AS is_open
FROM snap_parsed"""

OPEN_EXPOSURE = "WITH" + _SNAPSHOT + r"""
SELECT account_id, contract_type, COUNT(*) AS open_entries, SUM(position_value) AS exposure
FROM open_entries GROUP BY account_id, contract_type"""

POSITION_PER_SYMBOL = "WITH" + _SNAPSHOT + r"""
SELECT account_id, contract_type, symbol, side, entry_pos, poll_ts, position_value
FROM open_entries
QUALIFY row_number() OVER (PARTITION BY account_id, contract_type, symbol ORDER BY entry_pos DESC) = 1"""

OPEN_SYMBOLS = "WITH" + _SNAPSHOT + r"""
SELECT account_id, contract_type, list_sort(list_distinct(list(symbol))) AS symbols
FROM open_entries GROUP BY account_id, contract_type"""

_JOURNAL_SELECT = r"""
SELECT account_id, contract_type, symbol AS asset, 'trade' AS name, ROUND(exec_price, 5) AS entry_price,
       """ + iso_of_epoch_sql("entry_time") + r""" AS entry_date,
       CASE WHEN side = 'Buy' THEN 'Long' ELSE 'Short' END AS side,
       'Cryptocurrency' AS market, 'Bybit' AS exchange"""

JOURNAL_ENTRIES = "WITH" + _FILLS + "," + _INVERSE + "," + _OPENING + _JOURNAL_SELECT + r"""
FROM latest_opening"""

_DERIV_RECORD = {
    "symbol": "t.symbol",
    "side": "t.side",
    "exec_time": "CAST(t.entry_time AS VARCHAR)",
}

DERIVATIVES_JOURNAL = (
    "WITH" + _FILLS + "," + _INVERSE + "," + _OPENING + "," + _SNAPSHOT + "," + _STATE
    + _JOURNAL_SELECT
    + r"""
FROM latest_opening t
WHERE EXISTS (SELECT 1 FROM open_entries p
              WHERE p.account_id = t.account_id AND p.contract_type = t.contract_type
                AND p.symbol = t.symbol)
  AND NOT EXISTS (SELECT 1 FROM cur_state s
                  WHERE s.account_id = t.account_id AND s.state_key = 'BYBIT_' || t.symbol
                    AND """ + _matches(_DERIV_RECORD, "s.record") + ")"
)


def _plain_decimal_sql(column: str, dtype: str) -> str:
    t = _TRIM.format(c=column)
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST({t} AS {dtype}) END"
    )


_ISO_RE = r"'^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?Z$'"
_ISO_TS = (
    "CASE WHEN regexp_matches(sequence_timestamp, " + _ISO_RE + ") THEN TRY_CAST("
    "regexp_extract(sequence_timestamp, " + _ISO_RE + ", 1) || ' ' || "
    "regexp_extract(sequence_timestamp, " + _ISO_RE + ", 2) || '.' || "
    "rpad(substr(regexp_extract(sequence_timestamp, " + _ISO_RE + ", 4), 1, 6), 6, '0') || '+00' "
    "AS TIMESTAMPTZ) END"
)

# Current spot fills, typed; usable ones; and per-day orders.
_SPOT = r"""
cur_spot AS (
  SELECT * FROM spot_fills
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY poll_ts DESC) = 1
),
typed_spot AS (
  SELECT entry_id, account_id, order_id, product_id, side, poll_ts,
         """ + _plain_decimal_sql("price", "DECIMAL(18,8)") + r""" AS price,
         """ + _plain_decimal_sql("size", "DECIMAL(19,8)") + r""" AS size,
         """ + _plain_decimal_sql("commission", "DECIMAL(19,8)") + r""" AS commission,
         """ + _ISO_TS + r""" AS fill_ts
  FROM cur_spot
),
usable_spot AS (
  SELECT *, CAST(timezone('UTC', fill_ts) AS DATE) AS trade_date FROM typed_spot
  WHERE price IS NOT NULL AND size IS NOT NULL AND fill_ts IS NOT NULL AND side IS NOT NULL
),
spot_ord AS (
  SELECT account_id, order_id, product_id, side, trade_date,
         ROUND(CAST(SUM(price) AS DOUBLE) / COUNT(price), 5) AS price,
         CAST(SUM(size) AS DOUBLE) AS size, CAST(SUM(commission) AS DOUBLE) AS commission,
         MIN(fill_ts) AS first_ts
  FROM usable_spot GROUP BY account_id, order_id, product_id, side, trade_date
),
latest_buy AS (
  SELECT * FROM spot_ord WHERE side = 'BUY'
  QUALIFY row_number() OVER (PARTITION BY account_id, product_id
                             ORDER BY first_ts DESC, order_id DESC, trade_date DESC) = 1
)"""

_SPOT_RECORD = {
    "order_id": "t.order_id",
    "product_id": "t.product_id",
    "side": "'BUY'",
    "date": "strftime(t.trade_date, '%Y-%m-%d')",
}

CAST_FILL_AMOUNTS = "WITH" + _SPOT + r"""
SELECT entry_id, account_id, order_id, product_id, side, price, size, commission, fill_ts
FROM typed_spot WHERE price IS NOT NULL AND size IS NOT NULL AND fill_ts IS NOT NULL"""

ISO_DATE_TIME = "WITH" + _SPOT + r"""
SELECT entry_id, fill_ts, CAST(timezone('UTC', fill_ts) AS DATE) AS fill_date,
       strftime(timezone('UTC', fill_ts), '%H:%M:%S') AS fill_time
FROM typed_spot"""

SPOT_ORDERS = "WITH" + _SPOT + r"""
SELECT * FROM spot_ord"""

FILTER_SPOT_SIDE = "WITH" + _SPOT + r"""
SELECT * FROM spot_ord WHERE side = 'BUY'"""

TRADED_PRODUCTS = "WITH" + _SPOT + r"""
SELECT DISTINCT account_id, product_id FROM usable_spot WHERE side = 'BUY'"""

LATEST_SPOT_ORDER = "WITH" + _SPOT + r"""
SELECT account_id, product_id, order_id, trade_date, price, size, commission, first_ts FROM latest_buy"""

ORDER_RECENCY_INDEX = "WITH" + _SPOT + r"""
SELECT account_id, order_id, product_id, side, trade_date,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY first_ts DESC, order_id DESC, trade_date DESC, side ASC) - 1 AS idx
FROM spot_ord"""

SPOT_ORDERS_NEWEST_FIRST = "WITH" + _SPOT + r"""
SELECT *, row_number() OVER (ORDER BY first_ts DESC, order_id DESC, trade_date DESC, side ASC,
                                      account_id ASC) AS place
FROM spot_ord"""

RECENT_SPOT_ORDERS = "WITH" + _SPOT + r"""
SELECT account_id, rnk, order_id, product_id, trade_date, price, size, first_ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id
                                    ORDER BY first_ts DESC, order_id DESC, trade_date DESC) AS INTEGER) AS rnk
  FROM spot_ord WHERE side = 'BUY') r
WHERE rnk <= 5"""

SCAN_STATE = r"""
SELECT account_id, state_key, record, saved_ts FROM trade_state
QUALIFY row_number() OVER (PARTITION BY account_id, state_key ORDER BY saved_ts DESC) = 1"""

SPOT_JOURNAL = "WITH" + _SPOT + "," + _STATE + r"""
SELECT account_id, product_id AS asset, 'trade' AS name, price AS entry_price,
       strftime(timezone('UTC', first_ts), '%Y-%m-%dT%H:%M:%S') AS entry_date, 'Long' AS side,
       'Cryptocurrency' AS market, 'Coinbase' AS exchange
FROM latest_buy t
WHERE NOT EXISTS (SELECT 1 FROM cur_state s
                  WHERE s.account_id = t.account_id AND s.state_key = 'CB_' || t.product_id
                    AND """ + _matches(_SPOT_RECORD, "s.record") + ")"

UNLOGGED_TRADES = "WITH" + _SPOT + "," + _STATE + r"""
SELECT t.account_id, 'CB_' || t.product_id AS state_key, t.order_id, t.product_id, t.trade_date,
       CASE WHEN s.account_id IS NULL THEN 'new' ELSE 'changed' END AS change_kind
FROM latest_buy t
LEFT JOIN cur_state s ON s.account_id = t.account_id AND s.state_key = 'CB_' || t.product_id
WHERE s.account_id IS NULL OR NOT """ + _matches(_SPOT_RECORD, "s.record")

UNIFIED_JOURNAL = (
    "WITH" + _FILLS + "," + _INVERSE + "," + _OPENING + "," + _SNAPSHOT + "," + _SPOT + r"""
SELECT account_id, 'Bybit' AS exchange, symbol AS asset, 'trade' AS name, ROUND(exec_price, 5) AS entry_price,
       """ + iso_of_epoch_sql("entry_time") + r""" AS entry_date,
       CASE WHEN side = 'Buy' THEN 'Long' ELSE 'Short' END AS side, 'Cryptocurrency' AS market
FROM latest_opening t
WHERE EXISTS (SELECT 1 FROM open_entries p
              WHERE p.account_id = t.account_id AND p.contract_type = t.contract_type AND p.symbol = t.symbol)
UNION ALL
SELECT account_id, 'Coinbase', product_id, 'trade', price,
       strftime(timezone('UTC', first_ts), '%Y-%m-%dT%H:%M:%S'), 'Long', 'Cryptocurrency'
FROM latest_buy"""
)

MIGRATE_STATE_KEYS = r"""
SELECT account_id, state_key, record, saved_ts FROM (
  SELECT DISTINCT s.account_id,
         CASE WHEN i.symbol IS NOT NULL THEN 'CB_' || s.state_key ELSE s.state_key END AS state_key,
         s.record, s.saved_ts, i.symbol IS NOT NULL AS legacy
  FROM trade_state s
  LEFT JOIN (SELECT DISTINCT symbol FROM instruments WHERE contract_type = 'spot') i ON i.symbol = s.state_key
) t
QUALIFY row_number() OVER (PARTITION BY account_id, state_key ORDER BY saved_ts DESC, legacy ASC) = 1"""

_PNL = r"""
cur_pnl AS (
  SELECT * FROM closed_pnl_records
  QUALIFY row_number() OVER (PARTITION BY pnl_id ORDER BY poll_ts DESC) = 1
)"""

REALIZED_PNL_DAILY = "WITH" + _PNL + r"""
SELECT account_id, contract_type, symbol, CAST(make_timestamp(created_at * 1000000) AS DATE) AS utc_day,
       SUM(closed_pnl) AS pnl, COUNT(*) AS records
FROM cur_pnl GROUP BY ALL"""

CLOSED_TRADE_JOURNAL = "WITH" + _PNL + r"""
SELECT pnl_id, account_id, symbol AS asset, 'exit' AS name, ROUND(avg_exit_price, 5) AS exit_price,
       """ + iso_of_epoch_sql("created_at") + r""" AS exit_date,
       CASE WHEN side = 'Sell' THEN 'Long' ELSE 'Short' END AS side, closed_pnl AS pnl,
       'Cryptocurrency' AS market, 'Bybit' AS exchange
FROM cur_pnl"""

PNL_UNION = "WITH" + _PNL + r"""
SELECT pnl_id, account_id, symbol, closed_pnl, created_at,
       map_extract(extra, 'user_id')[1] AS user_id, map_extract(extra, 'exec_type')[1] AS exec_type,
       map_extract(extra, 'trade_time')[1] AS trade_time, map_extract(extra, 'note')[1] AS note
FROM cur_pnl"""

PNL_FOR_OPEN_POSITIONS = "WITH" + _PNL + "," + _SNAPSHOT + r"""
SELECT pnl_id, account_id, contract_type, symbol, closed_pnl, created_at FROM cur_pnl c
WHERE EXISTS (SELECT 1 FROM open_entries p WHERE p.account_id = c.account_id
              AND p.contract_type = c.contract_type AND p.symbol = c.symbol)"""

_UTC_DAY = "CAST(make_timestamp(CAST(fill_time AS BIGINT) * 1000000) AS DATE)"

ACCOUNT_ACTIVITY = "WITH" + _FILLS + r"""
SELECT account_id, COUNT(*) AS fills, COUNT(DISTINCT CASE WHEN order_id <> '' THEN order_id END) AS order_count,
       COUNT(DISTINCT symbol) AS symbols, MIN(fill_time) AS first_fill_time, MAX(fill_time) AS last_fill_time
FROM fills WHERE exec_type = 'Trade' GROUP BY account_id"""

ACCOUNT_DAILY_FEES = "WITH" + _FILLS + r"""
SELECT account_id, contract_type, """ + _UTC_DAY + r""" AS utc_day,
       CAST(SUM(exec_fee) AS DOUBLE) AS fees, CAST(SUM(exec_value) AS DOUBLE) AS volume, COUNT(*) AS fills
FROM fills WHERE exec_type = 'Trade' GROUP BY ALL"""

FUNDING_PAYMENTS = "WITH" + _FILLS + r"""
SELECT account_id, contract_type, symbol, """ + _UTC_DAY + r""" AS utc_day,
       CAST(SUM(exec_fee) AS DOUBLE) AS funding, COUNT(*) AS settlements
FROM fills WHERE exec_type = 'Funding' GROUP BY ALL"""

FILTER_EXEC_TYPE = "WITH" + _FILLS + r"""
SELECT exec_id, account_id, symbol, exec_type, fill_time FROM fills
WHERE contract_type = 'inverse' AND exec_type = 'Trade'"""

SELECT_SYMBOLS = r"""
SELECT exec_id, account_id, contract_type, symbol, exec_type FROM perp_executions
WHERE symbol IN ('BTCUSD', 'ETHUSDT')
QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY poll_ts DESC) = 1"""

NORMALIZE_CONTRACTS = "WITH" + _FILLS + r"""
SELECT exec_id, account_id, contract_type, symbol, fill_time, to_timestamp(fill_time) AS fill_ts FROM fills"""

EPOCH_DATE_TIME = "WITH" + _FILLS + r"""
SELECT exec_id, """ + _UTC_DAY + r""" AS exec_date_utc,
       strftime(make_timestamp(CAST(fill_time AS BIGINT) * 1000000), '%H:%M:%S') AS exec_time_utc
FROM fills"""

EXECUTIONS_NEWEST_FIRST = "WITH" + _FILLS + r"""
SELECT exec_id, account_id, symbol, fill_time,
       row_number() OVER (ORDER BY fill_time DESC NULLS LAST, exec_id DESC) AS place
FROM fills"""

DEDUPE_POLLED_EXECUTIONS = r"""
SELECT exec_id, arg_max(account_id, poll_ts) AS account_id, arg_max(contract_type, poll_ts) AS contract_type,
       arg_max(symbol, poll_ts) AS symbol, MIN(poll_ts) AS first_poll_ts, MAX(poll_ts) AS last_poll_ts,
       COUNT(*) AS landings
FROM perp_executions GROUP BY exec_id"""

LATE_FILLS = "WITH" + _FILLS + r"""
SELECT f.exec_id, f.account_id, f.symbol, f.fill_time, m.first_poll_ts,
       CAST(epoch(m.first_poll_ts) AS BIGINT) - f.fill_time AS delay_s
FROM fills f JOIN (SELECT exec_id, MIN(poll_ts) AS first_poll_ts FROM perp_executions GROUP BY exec_id) m
  USING (exec_id)
WHERE f.fill_time IS NOT NULL AND epoch(m.first_poll_ts) - f.fill_time > 600"""

COERCE_NUMERIC = r"""
SELECT DISTINCT account_id, contract_type, poll_ts, entry_pos,
       """ + parse_number_sql("position_value") + r""" AS position_value,
       """ + parse_number_sql("entry_price") + r""" AS entry_price,
       """ + parse_number_sql("leverage") + r""" AS leverage,
       position_value AS position_value_raw
FROM position_snapshots"""

POSITION_CHANGES = r"""
WITH per_poll AS (
  SELECT account_id, contract_type, symbol, poll_ts,
         bool_or(coalesce(""" + parse_number_sql("position_value") + r""" > 0, false)) AS is_open
  FROM position_snapshots GROUP BY ALL
), seq AS (
  SELECT *, lag(is_open) OVER (PARTITION BY account_id, contract_type, symbol ORDER BY poll_ts) AS prev
  FROM per_poll
)
SELECT account_id, contract_type, symbol, poll_ts,
       CASE WHEN is_open AND NOT coalesce(prev, false) THEN 'opened' ELSE 'closed' END AS event
FROM seq WHERE (is_open AND NOT coalesce(prev, false)) OR (NOT is_open AND coalesce(prev, false))"""

UNKNOWN_INSTRUMENTS = r"""
WITH seen AS (
  SELECT 'executions' AS source, contract_type, symbol, COUNT(*) AS row_count FROM (
    SELECT * FROM perp_executions
    QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY poll_ts DESC) = 1) GROUP BY ALL
  UNION ALL
  SELECT 'positions', contract_type, symbol, COUNT(*) FROM (SELECT DISTINCT * FROM position_snapshots) GROUP BY ALL
  UNION ALL
  SELECT 'spot_fills', 'spot', product_id, COUNT(*) FROM (
    SELECT * FROM spot_fills
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY poll_ts DESC) = 1) GROUP BY ALL
)
SELECT * FROM seen s WHERE NOT EXISTS (
  SELECT 1 FROM instruments i WHERE i.contract_type = s.contract_type AND i.symbol = s.symbol
    AND i.status = 'Trading')"""

# Brute force: every poll recomputes the latest BUY order of each key from the
# fill versions landed by then (polls x fills rows; fine for a check).
JOURNAL_REPLAY = r"""
WITH vrows AS (
  SELECT * FROM spot_fills
  QUALIFY row_number() OVER (PARTITION BY entry_id, poll_ts ORDER BY poll_ts) = 1
),
polls AS (SELECT DISTINCT poll_ts AS p FROM spot_fills),
as_of AS (
  SELECT polls.p, vrows.* FROM polls JOIN vrows ON vrows.poll_ts <= polls.p
  QUALIFY row_number() OVER (PARTITION BY polls.p, vrows.entry_id ORDER BY vrows.poll_ts DESC) = 1
),
typed AS (
  SELECT p, account_id, product_id, order_id, side,
         """ + _plain_decimal_sql("price", "DECIMAL(18,8)") + r""" AS price,
         """ + _plain_decimal_sql("size", "DECIMAL(19,8)") + r""" AS size,
         """ + _ISO_TS + r""" AS fill_ts
  FROM as_of
),
ord AS (
  SELECT p, account_id, product_id, order_id, CAST(timezone('UTC', fill_ts) AS DATE) AS trade_date,
         ROUND(CAST(SUM(price) AS DOUBLE) / COUNT(*), 5) AS price, CAST(SUM(size) AS DOUBLE) AS size,
         MIN(fill_ts) AS first_ts
  FROM typed
  WHERE price IS NOT NULL AND size IS NOT NULL AND fill_ts IS NOT NULL AND side = 'BUY'
  GROUP BY p, account_id, product_id, order_id, CAST(timezone('UTC', fill_ts) AS DATE)
),
latest AS (
  SELECT * FROM ord
  QUALIFY row_number() OVER (PARTITION BY p, account_id, product_id
                             ORDER BY first_ts DESC, order_id DESC, trade_date DESC) = 1
),
seq AS (
  SELECT *, lag(order_id) OVER w AS p_order, lag(trade_date) OVER w AS p_date,
         lag(price) OVER w AS p_price, lag(size) OVER w AS p_size,
         row_number() OVER w AS n
  FROM latest WINDOW w AS (PARTITION BY account_id, product_id ORDER BY p)
)
SELECT account_id, product_id, p AS poll_ts, order_id, trade_date, price, size FROM seq
WHERE n = 1 OR p_order IS DISTINCT FROM order_id OR p_date IS DISTINCT FROM trade_date
   OR p_price IS DISTINCT FROM price OR p_size IS DISTINCT FROM size"""

_PAGES = r"""
pages AS (
  SELECT * FROM landed_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY poll_ts) = 1
),
checked AS (
  SELECT *,
    CASE feed WHEN 'positions' THEN '$.result'
              WHEN 'closed_pnl' THEN '$.result.data'
              WHEN 'spot_fills' THEN '$.fills'
              WHEN 'executions' THEN CASE contract_type WHEN 'inverse' THEN '$.result.trade_list'
                                                        WHEN 'usdt_perp' THEN '$.result.data' END
    END AS list_path
  FROM pages
),
reasons AS (
  SELECT *, CASE
    WHEN http_status <> 200 THEN 'http_status'
    WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
    WHEN coalesce(json_type(body, '$.ret_code'), 'NULL') <> 'NULL'
         AND TRY_CAST(json_extract_string(body, '$.ret_code') AS DOUBLE) IS DISTINCT FROM 0 THEN 'error_code'
    WHEN list_path IS NULL THEN 'bad_shape'
    WHEN coalesce(json_type(body, list_path), 'MISSING') = 'ARRAY' THEN NULL
    WHEN feed = 'executions' AND json_type(body, list_path) = 'NULL' THEN NULL
    ELSE 'bad_shape' END AS reason
  FROM checked
)"""

VALIDATE_LANDED_RESPONSES = "WITH" + _PAGES + r"""
SELECT response_id, account_id, feed, poll_ts, reason FROM reasons WHERE reason IS NOT NULL"""

SCAN_POSITIONS = "WITH" + _PAGES + r""",
elems AS (
  SELECT response_id, account_id, contract_type, poll_ts, body,
         unnest(range(CAST(json_array_length(body, '$.result') AS BIGINT))) AS i
  FROM reasons WHERE reason IS NULL AND feed = 'positions'
),
recs AS (
  SELECT *, json_extract(body, '$.result[' || i || '].data') AS d FROM elems
)
SELECT response_id, account_id, contract_type, poll_ts, CAST(i AS INTEGER) AS entry_pos,
       json_extract_string(d, '$.symbol') AS symbol, json_extract_string(d, '$.side') AS side,
       """ + parse_number_sql("json_extract_string(d, '$.size')") + r""" AS size,
       """ + parse_number_sql("json_extract_string(d, '$.position_value')") + r""" AS position_value
FROM recs"""

SCAN_SPOT_FILLS = "WITH" + _PAGES + r""",
elems AS (
  SELECT response_id, account_id, poll_ts, body,
         unnest(range(CAST(json_array_length(body, '$.fills') AS BIGINT))) AS i
  FROM reasons WHERE reason IS NULL AND feed = 'spot_fills'
),
recs AS (SELECT *, json_extract(body, '$.fills[' || i || ']') AS f FROM elems)
SELECT response_id, account_id, poll_ts, CAST(i AS INTEGER) AS rec_pos,
       json_extract_string(f, '$.entry_id') AS entry_id, json_extract_string(f, '$.trade_id') AS trade_id,
       json_extract_string(f, '$.order_id') AS order_id, json_extract_string(f, '$.product_id') AS product_id,
       json_extract_string(f, '$.side') AS side, json_extract_string(f, '$.price') AS price,
       json_extract_string(f, '$.size') AS size, json_extract_string(f, '$.commission') AS commission,
       json_extract_string(f, '$.sequence_timestamp') AS sequence_timestamp,
       json_extract_string(f, '$.liquidity_indicator') AS liquidity_indicator,
       TRY_CAST(json_extract_string(f, '$.size_in_quote') AS BOOLEAN) AS size_in_quote,
       json_extract_string(f, '$.user_id') AS user_id
FROM recs"""


def _decode_sql(prop: str, kind: str) -> str:
    """Decode one journal page property by its type tag (DuckDB JSON functions)."""
    p = f"json_extract(props, '$.\"{prop}\"')"
    t = f"json_extract_string({p}, '$.type')"
    if kind == "array":
        return f"CASE WHEN {t} = 'multi_select' THEN json_extract_string({p}, '$.multi_select[*].name') END"
    if kind == "bool":
        return (
            f"CASE WHEN {t} = 'checkbox' THEN CAST(json_extract({p}, '$.checkbox') AS BOOLEAN) "
            f"WHEN {t} = 'formula' AND json_extract_string({p}, '$.formula.type') = 'boolean' "
            f"THEN CAST(json_extract({p}, '$.formula.boolean') AS BOOLEAN) END"
        )
    if kind == "double":
        return (
            f"CASE WHEN {t} = 'number' THEN CAST(json_extract({p}, '$.number') AS DOUBLE) "
            f"WHEN {t} = 'formula' AND json_extract_string({p}, '$.formula.type') = 'number' "
            f"THEN CAST(json_extract({p}, '$.formula.number') AS DOUBLE) "
            f"WHEN {t} = 'string' THEN TRY_CAST(json_extract_string({p}, '$.string') AS DOUBLE) END"
        )
    return (
        f"CASE {t} "
        f"WHEN 'title' THEN CASE WHEN json_array_length({p}, '$.title') = 0 THEN 'error' "
        f"ELSE json_extract_string({p}, '$.title[0].text.content') END "
        f"WHEN 'select' THEN json_extract_string({p}, '$.select.name') "
        f"WHEN 'date' THEN json_extract_string({p}, '$.date.start') "
        f"WHEN 'string' THEN json_extract_string({p}, '$.string') "
        f"WHEN 'formula' THEN CASE json_extract_string({p}, '$.formula.type') "
        f"  WHEN 'date' THEN json_extract_string({p}, '$.formula.date.start') "
        f"  WHEN 'string' THEN json_extract_string({p}, '$.formula.string') END "
        f"ELSE CASE WHEN {t} IS NOT NULL AND {t} NOT IN ('number', 'multi_select', 'checkbox') "
        f"THEN 'unsupported' END END"
    )


_JOURNAL_PROPS = [
    ("name", "Name", "str"), ("asset", "Asset", "str"), ("entry_price", "Entry Price", "double"),
    ("entry_date", "Entry Date", "str"), ("side", "Side", "str"), ("market", "Market", "str"),
    ("exchange", "Exchange", "str"), ("tags", "Tags", "array"), ("closed", "Closed", "bool"),
    ("r_multiple", "R Multiple", "double"), ("exit_day", "Exit Day", "str"), ("notes", "Notes", "str"),
]

_CUR_PAGES = r"""
cur_pages AS (
  SELECT * FROM journal_pages
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY last_edited_time DESC) = 1
),
live_pages AS (
  SELECT page_id, account_id, json_extract(page_json, '$.properties') AS props
  FROM cur_pages WHERE NOT archived
),
decoded AS (
  SELECT page_id, account_id, """ + ",\n         ".join(
    f"{_decode_sql(prop, kind)} AS {col}" for col, prop, kind in _JOURNAL_PROPS
) + r"""
  FROM live_pages
)"""

DECODE_JOURNAL = "WITH" + _CUR_PAGES + r"""
SELECT * FROM decoded"""

DUPLICATE_JOURNAL_PAGES = "WITH" + _CUR_PAGES + r"""
SELECT account_id, asset, entry_date, side, lower(""" + _TRIM.format(c="exchange") + r""") AS exchange,
       COUNT(*) AS pages, list_sort(list(page_id)) AS page_ids
FROM decoded WHERE asset IS NOT NULL AND entry_date IS NOT NULL
GROUP BY ALL HAVING COUNT(*) > 1"""

AUDIT_PROPERTY_TYPES = "WITH" + _CUR_PAGES + r""",
props AS (
  SELECT page_id, unnest(json_keys(props)) AS prop_name, props FROM live_pages
)
SELECT prop_name, json_extract_string(props, '$."' || prop_name || '".type') AS prop_type,
       COUNT(DISTINCT page_id) AS pages
FROM props
WHERE coalesce(json_extract_string(props, '$."' || prop_name || '".type'), '') NOT IN
      ('date', 'number', 'multi_select', 'select', 'string', 'formula', 'title', 'checkbox')
GROUP BY ALL"""

JOURNAL_RECONCILIATION = (
    "WITH" + _FILLS + "," + _INVERSE + "," + _OPENING + "," + _SNAPSHOT + "," + _SPOT + ","
    + _CUR_PAGES.lstrip("\n") + r""",
expected AS (""" + UNIFIED_JOURNAL.split("\nSELECT", 1)[1].join(["SELECT", ""]) + r""")
SELECT e.account_id, e.exchange, e.asset, e.entry_date,
       CASE WHEN EXISTS (SELECT 1 FROM decoded d WHERE d.account_id = e.account_id AND d.asset = e.asset
                         AND d.entry_date = e.entry_date
                         AND lower(""" + _TRIM.format(c="d.exchange") + r""") = lower(""" + _TRIM.format(c="e.exchange") + r"""))
            THEN 'logged' ELSE 'missing' END AS status
FROM expected e"""
)

# Landed execution pages as typed fills (the ``extra`` map of unknown keys is
# left out: DuckDB re-prints numbers).
SCAN_EXECUTIONS_TYPED = "WITH" + _PAGES + r""",
elems AS (
  SELECT response_id, account_id, contract_type, poll_ts, page, body, list_path,
         unnest(range(CAST(coalesce(json_array_length(body, list_path), 0) AS BIGINT))) AS i
  FROM reasons WHERE reason IS NULL AND feed = 'executions' AND json_type(body, list_path) = 'ARRAY'
),
recs AS (SELECT *, json_extract(body, list_path || '[' || i || ']') AS r FROM elems)
SELECT response_id, account_id, contract_type, poll_ts, page, CAST(i AS INTEGER) AS rec_pos,
       json_extract_string(r, '$.order_id') AS order_id, json_extract_string(r, '$.symbol') AS symbol,
       json_extract_string(r, '$.side') AS side, json_extract_string(r, '$.exec_type') AS exec_type,
       TRY_CAST(json_extract_string(r, '$.exec_price') AS DECIMAL(18,8)) AS exec_price,
       TRY_CAST(json_extract_string(r, '$.exec_qty') AS DECIMAL(19,8)) AS exec_qty,
       TRY_CAST(json_extract_string(r, '$.exec_value') AS DECIMAL(19,8)) AS exec_value,
       TRY_CAST(json_extract_string(r, '$.exec_fee') AS DECIMAL(19,8)) AS exec_fee,
       TRY_CAST(json_extract_string(r, '$.closed_size') AS DECIMAL(19,8)) AS closed_size,
       TRY_CAST(json_extract_string(r, '$.cross_seq') AS BIGINT) AS cross_seq,
       TRY_CAST(json_extract_string(r, CASE contract_type WHEN 'inverse' THEN '$.exec_time'
                                                  ELSE '$.trade_time' END) AS BIGINT) AS fill_time
FROM recs"""

# Current fills of both venues in one shape, for the journal field steps.
_VENUE_FILLS = "WITH" + _FILLS + "," + _SPOT + r""",
venue_fills AS (
  SELECT account_id, 'derivatives' AS venue, CAST(exec_id AS VARCHAR) AS fill_id, symbol AS instrument,
         side, exec_price AS price, fill_time AS fill_epoch, 'Buy' AS long_side, 'BYBIT_' AS key_prefix
  FROM fills
  UNION ALL
  SELECT account_id, 'spot', entry_id, product_id, side, price,
         CAST(floor(epoch(fill_ts)) AS BIGINT), 'BUY', 'CB_'
  FROM typed_spot
)"""

_FILL_TS = "make_timestamp(CAST(fill_epoch AS BIGINT) * 1000000)"

FORMAT_DATE_TIME = _VENUE_FILLS + r"""
SELECT account_id, venue, fill_id, instrument, strftime(""" + _FILL_TS + r""", '%Y-%m-%d') AS trade_date,
       strftime(""" + _FILL_TS + r""", '%H:%M:%S') AS trade_time
FROM venue_fills"""

ENTRY_DATE = _VENUE_FILLS + r"""
SELECT account_id, venue, fill_id, instrument, strftime(""" + _FILL_TS + r""", '%Y-%m-%dT%H:%M:%S') AS entry_date
FROM venue_fills"""

ENTRY_PRICE = _VENUE_FILLS + r"""
SELECT account_id, venue, fill_id, instrument, price, CAST(ROUND(price, 5) AS DOUBLE) AS entry_price
FROM venue_fills"""

SIDE_LABEL = _VENUE_FILLS + r"""
SELECT account_id, venue, fill_id, instrument, side,
       CASE WHEN side = long_side THEN 'Long' ELSE 'Short' END AS side_label
FROM venue_fills"""

STATE_KEY = _VENUE_FILLS + r"""
SELECT DISTINCT account_id, venue, instrument, key_prefix || instrument AS state_key
FROM venue_fills"""
